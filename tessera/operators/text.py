"""Text operators: tokens, stop words, word pairs, vocabularies, frequencies, tags.

All are column expressions or built-in feature transformers, evaluated on
the executors next to the data; corpus counts are ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Trimmed from both ends of text fields.
WHITE_SPACE = " \t\n\r\f\v"
#: Separates words: white space of any script.
SPACES = r"[\s\p{Z}]+"


def strip(text: str | Column) -> Column:
    """``text`` without leading and trailing white space."""
    return F.trim(text, F.lit(WHITE_SPACE))


def english_stop_words() -> list[str]:
    """Spark ML's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(text: Column, strip: str = r"[.!?\-]") -> Column:
    """Delete the ``strip`` characters, lower-case, split on white space, drop empty tokens."""
    cleaned = F.lower(F.regexp_replace(text, strip, ""))
    return F.filter(F.split(cleaned, SPACES), lambda t: t != "")


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Drop stop words, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def remove_stop_words_ml(df: DataFrame, input_col: str, output_col: str,
                         stop_words: Sequence[str] | None = None) -> DataFrame:
    """The same with the ML transformer (case-insensitive by default)."""
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover.transform(df)


def ngrams(tokens: Column, n: int = 2) -> Column:
    """Adjacent n-grams joined by one space; empty when there are fewer than n tokens."""
    if n == 1:
        return tokens
    idx = F.sequence(F.lit(0), F.size(tokens) - n)
    grams = F.transform(idx, lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_transform(df: DataFrame, input_col: str, output_col: str, n: int = 2) -> DataFrame:
    """The same with the ML transformer."""
    return NGram(n=n, inputCol=input_col, outputCol=output_col).transform(df)


def term_counts(df: DataFrame, terms: str, term_col: str = "term") -> DataFrame:
    """Corpus occurrences and document counts of each term, in one aggregate.

    Each row contributes every distinct term once with its in-row count, so
    document frequency needs no row id and occurrences no second pass.
    """
    per_row = df.select(F.col(terms).alias("_t")).select(
        F.explode(F.array_distinct("_t")).alias(term_col), F.col("_t"))
    per_row = per_row.withColumn("_c", F.size(F.filter("_t", lambda x: x == F.col(term_col))))
    return per_row.groupBy(term_col).agg(F.sum("_c").cast("long").alias("n_occurrences"),
                                         F.count(F.lit(1)).alias("n_notes"))


def corpus_words(text: Column) -> Column:
    """Lower-cased words split on white space, stripped of leading and trailing
    characters that are neither letters nor digits, empty ones dropped."""
    words = F.split(F.lower(text), SPACES)
    stripped = F.transform(words, lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(stripped, lambda w: w != "")


def token_rows(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """One row per word or punctuation token of each line, case kept, with its position."""
    tokens = F.regexp_extract_all(F.col(text), F.lit(r"(\p{L}[\p{L}\p{M}'’]*|\p{N}+(?:[.,]\p{N}+)*|[^\s\p{L}\p{N}])"), 1)
    return df.select(F.col(id_col), F.posexplode(tokens).alias("position", "token"))
