"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to ``order`` bytes long with the
counts of the bytes that followed them in its training texts.  A byte costs
``-log2`` of its probability in the longest known context; a byte not seen
there pays an escape and is looked up in the next shorter context, where the
bytes already ruled out are excluded.  A text belongs to the language that
encodes it in the fewest bits.

The counts are frozen after training, so a byte's cost depends on the current
context alone.  The trees are therefore compiled into one automaton: ``follow``
gives the next context and ``cost`` the bits in every language.  Scoring a
batch of texts is then a few table look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprofile.llm.columns import free_name, unit_hash

UNDETERMINED = "und"
# Contexts at the start of a text are filled with this byte, a line feed.
START = 10
# Bytes counted or scored at once; bounds the memory of the look-ups.
CHUNK = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Frozen context trees; ``symbol`` maps bytes to columns, 0 for unseen ones."""

    languages: list[str]
    order: int
    symbol: np.ndarray
    follow: np.ndarray
    cost: np.ndarray


def _grams(order: int):
    """Count runs of ``order + 1`` bytes per language, a few texts at a time."""

    def codes(text: bytes) -> np.ndarray:
        data = np.frombuffer(bytes([START]) * order + text, np.uint8)
        code = np.zeros(len(text), np.int64)
        for i in range(order + 1):
            code = code << 8 | data[i : i + len(text)]
        return code

    def counted(lang: str, parts: list[np.ndarray]) -> pd.DataFrame:
        gram, n = np.unique(np.concatenate(parts), return_counts=True)
        return pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts, size = [], 0
                for text in texts:
                    parts.append(codes(text))
                    size += len(text)
                    if size > CHUNK:
                        yield counted(lang, parts)
                        parts, size = [], 0
                if parts:
                    yield counted(lang, parts)

    return count


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    order: int = 3,
    documents_per_language: int = 1500,
    largest_text: int = 1_000_000,
    min_context: int = 4,
) -> LanguageModel:
    """Learn context trees from labelled documents.

    Training reads whole texts of a bounded sample: about
    ``documents_per_language`` documents of each language, chosen by a hash of
    ``key``, none above ``largest_text`` bytes.  Contexts seen fewer than
    ``min_context`` times are left out.  Rows without text or language are not
    used; without any usable row the model knows no language.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be between 1 and 6 bytes")
    usable = docs.select(
        F.col(text).cast("binary").alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")
    ).where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.octet_length("text") <= largest_text))
    totals = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not totals:
        return compile_model(pd.DataFrame({"lang": [], "gram": [], "n": []}), order, min_context)
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, documents_per_language / n)])
    sample = usable.where(unit_hash(F.col("key"), F.lit("train")) < share[F.col("lang")]).select("lang", "text")
    grams = sample.mapInPandas(_grams(order), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return compile_model(grams.toPandas(), order, min_context)


def compile_model(grams: pd.DataFrame, order: int, min_context: int = 1) -> LanguageModel:
    """Turn counts of ``order + 1``-byte runs into the context automaton."""
    languages = sorted(set(grams["lang"]))
    code = grams["gram"].to_numpy(np.int64)
    seen = np.unique(np.concatenate([code & 255, [START]]))
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    width, last = len(seen) + 1, symbol[code & 255]
    speaker = np.searchsorted(languages, grams["lang"].to_numpy(object)) if languages else np.zeros(0, int)
    n = grams["n"].to_numpy(np.float64)

    # Contexts by length; a context's suffix is a context too, as it is at least as frequent.
    levels, first = [np.zeros(1, np.int64)], [0]
    for k in range(1, order + 1):
        context, where = np.unique((code >> 8) & (256**k - 1), return_inverse=True)
        often = np.bincount(where, n, len(context)) >= min_context
        first.append(first[-1] + len(levels[-1]))
        levels.append(context[often])
    states = first[-1] + len(levels[-1])

    def state(k: int, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(levels[k], context), max(len(levels[k]) - 1, 0))
        known = levels[k][at] == context if len(levels[k]) else np.zeros(len(context), bool)
        return first[k] + at, known

    follow = np.zeros((states, width), np.int64)
    suffix = np.zeros(states, np.int64)
    for k in range(order + 1):
        own = slice(first[k], first[k] + len(levels[k]))
        if k:
            suffix[own], _ = state(k - 1, levels[k] & (256 ** (k - 1) - 1))
            follow[own] = follow[suffix[own]]
        if k < order:
            parent, known = state(k, levels[k + 1] >> 8)
            child = first[k + 1] + np.arange(len(levels[k + 1]))
            follow[parent[known], symbol[levels[k + 1] & 255][known]] = child[known]

    cost = np.zeros((states, width, len(languages)), np.float32)
    for i in range(len(languages)):
        counts = np.zeros((states, width))
        mine = speaker == i
        for k in range(order + 1):
            at, known = state(k, (code[mine] >> 8) & (256**k - 1))
            np.add.at(counts, (at[known], last[mine][known]), n[mine][known])
        cost[:, :, i] = _code_lengths(counts, suffix, order)
    return LanguageModel(languages, order, symbol, follow.reshape(-1), cost.reshape(states * width, len(languages)))


def _code_lengths(counts: np.ndarray, suffix: np.ndarray, order: int) -> np.ndarray:
    """Bits of every byte in every context, with escapes (method C) and exclusion."""
    bits = np.zeros(counts.shape)
    coded = np.zeros(counts.shape, bool)
    escaped = np.zeros(len(counts))
    at = np.arange(len(counts))
    for _ in range(order + 1):
        fresh = np.where(coded, 0, counts[at])
        total, kinds = fresh.sum(1), (fresh > 0).sum(1)
        some = total + kinds > 0
        whole = np.where(some, total + kinds, 1)
        new = fresh > 0
        bits = np.where(new, escaped[:, None] - np.log2(np.where(new, fresh, 1) / whole[:, None]), bits)
        escaped += np.where(some, -np.log2(np.where(some, kinds, 1) / whole), 0)
        coded |= new
        at = suffix[at]
    rest = escaped + np.log2(np.maximum(256 - coded.sum(1), 1))
    return np.where(coded, bits, rest[:, None])


def code_length(model: LanguageModel, text: bytes) -> np.ndarray:
    """Bits that the whole text takes in each language."""
    bits = np.zeros(len(model.languages))
    width = int(model.symbol.max()) + 1
    padded = bytes([START]) * model.order + text
    for low in range(0, len(text), CHUNK):
        column = model.symbol[np.frombuffer(padded[low : low + CHUNK + model.order], np.uint8)]
        n = len(column) - model.order
        state = np.zeros(n, np.int64)
        for i in range(model.order):
            state = model.follow[state * width + column[i : i + n]]
        bits += model.cost[state * width + column[model.order :]].sum(0, dtype=np.float64)
    return bits


def _predictor(model: LanguageModel):
    @F.arrow_udf("struct<lang:string,score:double,bits_per_byte:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                if not text.is_valid:
                    rows.append(None)
                    continue
                text = text.as_py()
                bits = code_length(model, text)
                best = int(bits.argmin())
                score = 1 / np.exp2(bits[best] - bits).sum()
                rows.append((model.languages[best], float(score), float(bits[best] / len(text))))
            yield pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())]))

    return predict


def predicted(model: LanguageModel, text: str = "text") -> Column:
    """A struct column ``lang, score, bits_per_byte`` predicted from whole texts.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter, or
    the model knows no language.  ``score`` is the language's probability when
    all are equally likely beforehand; ties go to the first name.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    if not model.languages:
        return none
    predict = _predictor(model)
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(F.when(has_letter, F.col(text).cast("binary")))).otherwise(none)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with the prediction in a new struct column, and that column's name."""
    name = free_name(docs, "language")
    return docs.withColumn(name, predicted(model, text)), name


def usual_cost(docs: DataFrame, model: LanguageModel, text: str = "text", share: float = 0.999) -> dict[str, float]:
    """Bits a byte that ``share`` of the texts predicted to be in a language stay below.

    Give texts that the model didn't learn from.  Texts under 200 bytes are left
    out: a few rare words make them look foreign.
    """
    found, name = identify(docs.where(F.octet_length(text) >= 200), model, text)
    cost = F.percentile_approx(f"{name}.bits_per_byte", share, 10_000)
    return {r[0]: r[1] for r in found.groupBy(f"{name}.lang").agg(cost).collect() if r[1] is not None}


def is_foreign(language: Column, usual: dict[str, float], text: Column, margin: float = 4.0, evidence: float = 100.0) -> Column:
    """Whether a text is in none of the languages known.

    Its best language then needs ``margin`` bits a byte more than usual, and that
    adds up to ``evidence`` bits at least, so that short texts aren't judged by a
    few odd words.  Texts without a language are foreign too.
    """
    limits = F.create_map(*[F.lit(x) for pair in usual.items() for x in pair]) if usual else F.create_map().cast("map<string,double>")
    excess = language["bits_per_byte"] - F.coalesce(F.try_element_at(limits, language["lang"]), F.lit(8.0)) - margin
    return (language["lang"] == UNDETERMINED) | F.coalesce((excess > 0) & (excess * F.octet_length(text) > evidence), F.lit(False))
