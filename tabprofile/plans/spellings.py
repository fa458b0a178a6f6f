"""Text values that differ only in case, white space or Unicode form."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprofile.sources.tables import read_table

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"


def common_form(value: Column) -> Column:
    """The text in lower case, composed form (NFC) and with single spaces between words only.

    Spark has no function that composes characters, so batches of values go through Python.
    """
    spaces = re.compile(f"[{WHITE_SPACE}]+")

    @F.arrow_udf("string")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([spaces.sub(" ", unicodedata.normalize("NFC", v.lower())).strip(" ") for v in batch.to_pylist()], pa.string())

    return apply(value)


def spelling_variants(table: DataFrame) -> DataFrame:
    """Every spelling of each text that a column spells in several ways: ``name, value, occurrences, main_spelling``.

    Reads text columns and the elements of text arrays.  The main spelling occurs most
    often, on a tie it is the first in code point order.  Values are counted before
    they are compared, so a frequent value is one row by then.
    """
    def elements(f: T.StructField) -> Column | None:
        if isinstance(f.dataType, T.StringType):
            return F.array(F.col(f.name))
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
            return F.coalesce(F.col(f.name), F.array().cast("array<string>"))
        return None

    def named(f: T.StructField) -> Column:
        return F.transform(elements(f), lambda x: F.struct(F.lit(f.name).alias("name"), x.alias("value")))

    read = [named(f) for f in table.schema.fields if elements(f) is not None]
    if not read:
        return table.sparkSession.createDataFrame([], "name string, value string, occurrences long, main_spelling string")
    cells = F.flatten(F.array(*read))
    counts = table.select(F.inline(cells)).where("value is not null").groupBy("name", "value").agg(F.count("*").alias("occurrences"))
    spelled = counts.withColumn("_text", common_form(F.col("value")))
    main = F.min_by("value", F.struct(-F.col("occurrences"), F.col("value"))).alias("main_spelling")
    texts = spelled.groupBy("name", "_text").agg(F.count("*").alias("_spellings"), main).where("_spellings > 1")
    return spelled.join(texts, ["name", "_text"]).select("name", "value", "occurrences", "main_spelling")


def export_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Texts of the revenue export that are spelled in several ways."""
    return spelling_variants(read_table(spark, root, "revenue_records"))
