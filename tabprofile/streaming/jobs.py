"""Structured Streaming jobs over arriving rows.

Every job reads its input table as a file stream and handles each micro-batch
in ``foreachBatch`` with the same code as the batch job, so both give the same
final result.  Exactly-once output comes from two things together: the
stream's checkpoint (a batch is replayed with the same id after a stop) and
sinks keyed by the input key or by batch id (a replayed batch rewrites or
skips what it already wrote).  Jobs run with ``availableNow``: they process
everything present, stop, and resume from the checkpoint on the next call.

Incremental profiles keep as state the grouped rows seen so far (each distinct
row with its count, NaN as null).  A batch only adds its own groups as a new
segment; every eighth batch merges the last eight segments into one, every 64th
those that came of this, and so on.  A row is thus rewritten once for each
eightfold growth of the history, not once a batch.  Profile and quality report are
computed exactly from the weighted groups, so copies arriving in different batches
are still duplicates and quartiles cover every row read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprofile.operators import duplicates as dupops
from tabprofile.plans import catalog as cat
from tabprofile.plans import ingest, ledger
from tabprofile.plans.table_profile import TableProfiler
from tabprofile.session import job_folder
from tabprofile.sources.tables import read_table, table_path


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table as a stream of appended rows (its files, in arrival order).

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    schema = read_table(spark, root, name).schema
    path = table_path(root, name)
    # A file stream watches a folder or a glob; a glob naming exactly the
    # table's path also works when the table is a single file.
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def run_until_caught_up(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process every available row batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- catalog jobs -----------------------------------------------------------


def ingest_uploads_stream(spark: SparkSession, root: str) -> DataFrame:
    """Admit uploads as they arrive; same outcomes, files and entries as the batch ingest."""
    area = job_folder(spark, "ingest_uploads_stream", root)
    base_catalog = read_table(spark, root, "dataset_catalog")
    base_store = read_table(spark, root, "stored_files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_uploads(batch, base_catalog, base_store, f"{area}/catalog_area")

    run_until_caught_up(stream_table(spark, root, "uploads"), handle, f"{area}/checkpoint")
    return ledger.read_all(spark, f"{area}/catalog_area/outcomes", ingest.INGEST_OUTCOME_SCHEMA)


def register_datasets_stream(spark: SparkSession, root: str) -> DataFrame:
    """Register entries as requests arrive; same outcomes and entries as the batch job."""
    area = job_folder(spark, "register_datasets_stream", root)
    base_catalog = read_table(spark, root, "dataset_catalog")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.register_datasets(batch, base_catalog, f"{area}/catalog_area")

    run_until_caught_up(stream_table(spark, root, "register_requests"), handle, f"{area}/checkpoint")
    return ledger.read_all(spark, f"{area}/catalog_area/outcomes", ingest.REGISTER_OUTCOME_SCHEMA)


RESOLVED_SCHEMA = (
    "request_id bigint, dataset_id bigint, requested_at timestamp, stored_filename string, "
    "ready boolean, error string"
)


def resolve_profile_requests_stream(spark: SparkSession, root: str) -> DataFrame:
    """Resolve profile requests as they are logged, each request_id once."""
    area = job_folder(spark, "resolve_profile_requests_stream", root)
    catalog = read_table(spark, root, "dataset_catalog")
    stored = read_table(spark, root, "stored_files")
    out = f"{area}/resolved"

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = ledger.read_near(batch, "request_id", out, RESOLVED_SCHEMA).select("request_id")
        fresh = batch.join(done, "request_id", "left_anti")
        ledger.append(cat.resolve(fresh, catalog, stored), "request_id", out)

    run_until_caught_up(stream_table(spark, root, "profile_requests"), handle, f"{area}/checkpoint")
    return ledger.read_all(spark, out, RESOLVED_SCHEMA)


# -- incremental profiles -----------------------------------------------------

COUNT = "_occurrences"


# Segments that are merged into one.
MERGED = 8


def live_segments(batches: int) -> list[tuple[int, int]]:
    """The fewest segments that hold the first ``batches`` batches: ``(width, last batch)``."""
    width, end, out = 1, 0, []
    while width * MERGED <= batches:
        width *= MERGED
    while width:
        while end + width <= batches:
            end += width
            out.append((width, end - 1))
        width //= MERGED
    return out


def _read_segments(spark: SparkSession, state: str, segments: list[tuple[int, int]]) -> DataFrame:
    """The groups of several segments; one that can't be read is an error, as its rows would be lost."""
    return spark.read.parquet(*[f"{state}/width={width}/batch={last}" for width, last in segments])


def add_segment(batch: DataFrame, batch_id: int, state: str) -> None:
    """Keep a batch's grouped rows, and merge segments when their number is full.

    What is written depends on the batch's number alone, so a replayed batch
    replaces exactly what its first run wrote.
    """
    dupops.row_groups(batch, COUNT).write.mode("overwrite").parquet(f"{state}/width=1/batch={batch_id}")
    width = MERGED
    while (batch_id + 1) % width == 0:
        parts = [(width // MERGED, batch_id - i * width // MERGED) for i in range(MERGED)]
        merged = dupops.merge_groups(_read_segments(batch.sparkSession, state, parts), COUNT)
        merged.write.mode("overwrite").parquet(f"{state}/width={width}/batch={batch_id}")
        width *= MERGED
    # Says which segments there must be: a lost one is then an error, not a shorter history.
    batch.sparkSession.range(1).write.mode("overwrite").parquet(f"{state}/seen/batch={batch_id}")


def _rows_so_far(spark: SparkSession, root: str, job: str) -> TableProfiler:
    """Read what has arrived, then profile the groups of all batches."""
    area = job_folder(spark, f"{job}/segments", root)
    state = f"{area}/state"
    run_until_caught_up(stream_table(spark, root, "revenue_records"), lambda batch, i: add_segment(batch, i, state), f"{area}/checkpoint")
    last = ingest.read_or_empty(spark, f"{state}/seen", "id bigint, batch bigint").agg(F.max("batch")).first()[0]
    if last is None:
        return TableProfiler(read_table(spark, root, "revenue_records").limit(0))
    segments = live_segments(last + 1)
    groups = _read_segments(spark, state, segments)
    if len(segments) > 1:  # merged once for the several passes of a profile
        groups = dupops.merge_groups(groups, COUNT).checkpoint()
    return TableProfiler(groups, weight=COUNT)


def incremental_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of all revenue rows read so far, kept current batch by batch."""
    return _rows_so_far(spark, root, "incremental_quality_report").quality_report()


def incremental_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of all revenue rows read so far, kept current batch by batch."""
    return _rows_so_far(spark, root, "incremental_column_profile").column_profile().orderBy("position")
