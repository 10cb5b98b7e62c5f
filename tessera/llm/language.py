"""Language identification that fuses the text with what is known about its origin."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.words import text_column
from tessera.session import bounded_broadcast

#: Labelled documents per language that the text model is fitted on, at most about.
SAMPLE = 2000
#: The code of texts whose language can't be told.
UNKNOWN = "und"
#: Hash values of three-letter runs, and how many of these a text's evidence counts at most.
GRAMS, EVIDENCE = 1 << 16, 60
#: Documents that a prior further up the hierarchy is worth, and the prior of no language.
STRENGTH, NO_LANGUAGE = 10.0, 1e-3

_byte = np.arange(256)
_letter = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, np.where((_byte >= 97) & (_byte <= 122) | (_byte >= 128), _byte, 32)).astype(np.uint32)


def _letter_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first row, the hash of each run of three letters or word ends, and each row's part."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (1 << 20), "right")) - 1)
        letters = _letter[data[offsets[row] : offsets[last]]]
        cut = offsets[row : last + 1] - offsets[row]
        if len(letters) > 2:
            a, b, c = letters[:-2], letters[1:-1], letters[2:]
            use = (b != 32) | ((a != 32) & (c != 32))
            for edge in (cut[1:-1] - 1, cut[1:-1] - 2):
                use[edge[(edge >= 0) & (edge < len(use))]] = False
            at = np.flatnonzero(use)
            runs = ((a[at] << np.uint32(16) | b[at] << np.uint32(8) | c[at]) * np.uint32(2654435761)) >> np.uint32(16)
            yield row, runs, np.searchsorted(at, cut)
        else:
            yield row, np.empty(0, np.uint32), np.zeros(len(cut), np.int64)
        row = last


def _count_runs(languages: list[str]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * GRAMS, np.int64)
        for batch in batches:
            language = np.array([languages.index(x) for x in batch.column("language").to_pylist()], np.int64)
            for row, runs, cut in _letter_runs(text_column(batch.column("text"))):
                own = np.repeat(language[row : row + len(cut) - 1], np.diff(cut))
                total += np.bincount(own * GRAMS + runs, minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    return count


def fit_text_model(docs: DataFrame, language: Column, text_col: str = "text", sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each letter run in them, from labelled rows.

    About ``sample`` rows per language are used, chosen by a hash of the text. Rows without
    a label are ignored.
    """
    rows = docs.select(language.alias("language"), F.col(text_col).alias("text")).filter("language IS NOT NULL AND text IS NOT NULL")
    sizes = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((GRAMS, 0))
    parts = F.create_map(*[F.lit(x) for k in languages for x in (k, max(1, sizes[k] // sample))])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), parts[F.col("language")]) == 0)
    cells = chosen.mapInArrow(_count_runs(languages), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(len(languages) * GRAMS, 0.05)
    counts[cells["cell"].to_numpy(np.int64)] += cells["n"].to_numpy(np.float64)
    counts = counts.reshape(len(languages), GRAMS)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T


def _evidence(model) -> Callable:
    def score(texts: pa.Array) -> pa.Array:
        table = model.value
        scores = []
        for _, runs, cut in _letter_runs(text_column(texts)):
            n = np.diff(cut)
            weight = np.minimum(1.0, EVIDENCE / np.maximum(n, 1))
            columns = []
            for column in range(table.shape[1]):
                total = np.zeros(len(runs) + 1)
                np.cumsum(table[runs, column], out=total[1:])
                columns.append((total[cut[1:]] - total[cut[:-1]]) * weight)
            columns.append(np.where(n > 0, -math.log(GRAMS) * n * weight, 0.0))
            scores.append(np.column_stack([*columns, n]))
        flat = np.concatenate(scores) if scores else np.zeros((0, table.shape[1] + 2))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel()))

    return score


def _logs(counts: Column, above: list[Column]) -> list[Column]:
    """Shares of ``counts`` smoothed towards those one level up."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return [(counts[i] + STRENGTH * p) / (total + STRENGTH) for i, p in enumerate(above)]


def identify_language(docs: DataFrame, declared: Column, host: Column, suffix: Column, text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """The columns of ``docs`` in ``doc``, with ``language`` and its ``probability``.

    1. A model of letter runs, fitted on rows with a ``declared`` language, gives each text's
       likelihood in every language.
    2. What the texts alone say is counted per host, per address suffix and for all
       documents. A host's prior leans on that of its suffix, and this on the whole, the more
       so the fewer documents it has.
    3. How often texts of a language declare each value tells what a declaration is worth.
    4. Bayes' rule joins the likelihood, the declaration and the prior.

    Texts that are null, empty or without letters, or fit no language, are ``und``. Null
    declarations, hosts and suffixes are values like others. Repeated rows are judged alike.
    """
    languages, table = fit_text_model(docs, declared, text_col, sample)
    # Declared nondeterministic, or Spark would score each text again for every filter on the result.
    score = F.arrow_udf(_evidence(docs.sparkSession.sparkContext.broadcast(table)), "array<double>").asNondeterministic()
    n = len(languages)
    rows = docs.select(F.struct("*").alias("doc"), declared.cast("string").alias("declared"), host.cast("string").alias("host"),
                       suffix.cast("string").alias("suffix"), score(F.col(text_col)).alias("scores"))
    if not n:
        return rows.select("doc", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"))
    best = F.array_position(F.slice("scores", 1, n), F.array_max(F.slice("scores", 1, n))) - 1
    seen = stored(rows.filter(F.col("scores")[n + 1] > 0).select("declared", "host", "suffix", best.alias("best"))
                  .groupBy("declared", "host", "suffix", "best").agg(F.count("*").alias("n")), "language_counts")
    counts = F.array(*[F.sum(F.when(F.col("best") == i, F.col("n")).otherwise(0)).cast("double") for i in range(n)])
    everywhere = seen.agg(counts.alias("c")).first().c
    everywhere = [x or 0.0 for x in everywhere]
    overall = [F.lit((x + 1) / (sum(everywhere) + n)) for x in everywhere]
    suffixes = seen.groupBy("suffix").agg(counts.alias("c")).select("suffix", F.array(*_logs(F.col("c"), overall)).alias("above"))
    hosts = (seen.groupBy("suffix", "host").agg(counts.alias("c")).join(suffixes.withColumnRenamed("suffix", "s"), F.col("suffix").eqNullSafe(F.col("s")))
             .select(F.struct("suffix", "host").alias("origin"), F.array(*_logs(F.col("c"), [F.col("above")[i] for i in range(n)])).alias("prior")))
    values = seen.groupBy("declared").agg(counts.alias("c")).select(
        F.struct("declared").alias("value"), F.array(*[(F.col("c")[i] + 0.5) / (everywhere[i] + 0.5 * (n + 1)) for i in range(n)]).alias("worth"))
    joined = (rows.withColumns({"origin": F.struct("suffix", "host"), "value": F.struct("declared")})
              .join(bounded_broadcast(stored(hosts, "host_priors"), 200_000), "origin", "left").join(bounded_broadcast(stored(values, "declared_values"), 200_000), "value", "left"))
    known = [F.col("scores")[i] + F.log(F.coalesce(F.col("prior")[i], overall[i])) + F.log(F.coalesce(F.col("worth")[i], F.lit(1.0))) for i in range(n)]
    none = F.col("scores")[n] + math.log(NO_LANGUAGE)
    fused = joined.select("doc", F.col("scores")[n + 1].alias("n"), F.array(*known, none).alias("log"))
    top = F.array_max("log")
    chance = 1 / F.aggregate("log", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("log")))
    name = F.array(*[F.lit(x) for x in [*languages, UNKNOWN]])[(F.array_position("log", top) - 1).cast("int")]
    return fused.select("doc", F.when(F.col("n") > 0, name).otherwise(UNKNOWN).alias("language"), F.when(F.col("n") > 0, chance).otherwise(0.0).alias("probability"))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Languages of documents that carry a declared language and the source they came from."""
    return identify_language(docs, F.col("lang"), F.col("source"), F.regexp_replace("source", r"\d$", ""))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, how sure it is, and whether it has one at all."""
    found = identify_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc.doc_id", F.col("doc.lang").alias("declared"), "language", "probability", (F.col("language") != UNKNOWN).alias("kept"))
