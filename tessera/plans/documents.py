"""Document text: corpus word frequencies, word and punctuation tokens with part-of-speech
tags, and running a caller's Python library over rows on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text
from tessera.operators.panel import top_k
from tessera.plans.reports import report
from tessera.session import cut_lineage, run_dir
from tessera.sources.files import read_table, write_lines

# Default stop words of the corpus word count.
STOP_WORDS = ["the", "a", "an", "and", "or", "of", "to", "in", "on", "at", "for", "with", "is", "was", "it", "that",
              "this", "as", "by", "be", "are", "from", "i", "you", "he", "she", "they", "we", "not", "but"]
MIN_COUNT = 5
TOP = 2000

# Tags of closed-class words (determiners, pronouns, prepositions, conjunctions, auxiliaries), Penn style.
LEXICON = {
    "DT": ["the", "a", "an", "this", "that", "these", "those", "every", "each", "some", "any", "no"],
    "PRP": ["i", "you", "he", "she", "it", "we", "they", "me", "him", "her", "us", "them"],
    "PRP$": ["my", "your", "his", "its", "our", "their"],
    "IN": ["of", "in", "on", "at", "by", "for", "with", "from", "to", "into", "over", "under", "about", "after",
           "before", "between", "through", "during", "without", "within"],
    "CC": ["and", "or", "but", "nor", "yet", "so"],
    "MD": ["can", "could", "will", "would", "shall", "should", "may", "might", "must"],
    "VBZ": ["is", "has", "does"],
    "VBP": ["are", "am", "have", "do"],
    "VBD": ["was", "were", "had", "did"],
    "VB": ["be"],
    "VBN": ["been"],
    "RB": ["not", "very", "too", "also", "only", "just", "never", "always"],
    "WDT": ["which", "what", "whatever"],
    "WP": ["who", "whom"],
    "EX": ["there"],
}
# Suffix rules for open-class words, tried in order.
SUFFIXES = [("ing", "VBG"), ("ed", "VBD"), ("ly", "RB"), ("ous", "JJ"), ("ful", "JJ"), ("able", "JJ"),
            ("ive", "JJ"), ("tion", "NN"), ("ment", "NN"), ("ness", "NN"), ("s", "NNS")]


def count_words(docs: DataFrame, text_col: str, stop_words: list[str] = STOP_WORDS, min_count: int = MIN_COUNT,
                top: int = TOP) -> DataFrame:
    """Ranked corpus word counts: words at or above ``min_count``, the first ``top`` by count then word."""
    words = docs.select(F.explode(text.corpus_words(F.col(text_col))).alias("word"))
    stop = F.array(*[F.lit(w) for w in stop_words])
    counts = words.filter(~F.array_contains(stop, F.col("word"))).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.filter(F.col("n") >= min_count)
    return top_k(kept, [F.col("n").desc(), F.col("word")], top).select("rank", "word", "n")


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most frequent words of the documents that occur at least five times."""
    return count_words(read_table(spark, data_dir, "documents"), "text")


def stored_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts, also written as text lines to a new folder of the shared one."""
    counts = cut_lineage(word_frequencies(spark, data_dir))
    write_word_counts(counts, run_dir(spark, "word_frequencies"))
    return counts


def write_word_counts(freq: DataFrame, path: str) -> bool:
    """Write ``word<TAB>count`` lines; skipped (returns False) when the folder exists."""
    lines = freq.orderBy("rank").select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
    written = write_lines(lines.coalesce(1), path, skip_if_exists=True)
    report("word_frequencies", path=path, written=written)
    return written


def _lexicon(spark: SparkSession) -> DataFrame:
    rows = [(w, tag) for tag, words in LEXICON.items() for w in words]
    return spark.createDataFrame(rows, "word string, tag string")


def tag_tokens(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Part of speech per token from the token alone: lexicon first, then shape and suffix rules.

    The lexicon is a fixed table of closed-class words, broadcast to the
    join; everything else is a column expression.
    """
    lex = F.broadcast(_lexicon(tokens.sparkSession).withColumnRenamed("tag", "_lex"))
    low = F.lower(F.col(token_col))
    joined = tokens.withColumn("_low", low).join(lex, F.col("_low") == lex["word"], "left").drop("word")
    tok = F.col(token_col)
    rule = (F.when(tok.rlike(r"^\p{N}+([.,]\p{N}+)*$"), "CD")
            .when(tok.rlike(r"^[.!?]$"), ".")
            .when(tok.rlike(r"^[,;:]$"), ",")
            .when(tok.rlike(r"^[^\p{L}\p{N}]+$"), "SYM"))
    suffix = None
    for suf, tag in SUFFIXES:
        cond = F.col("_low").endswith(suf) & (F.length("_low") > len(suf) + 2)
        suffix = F.when(cond, tag) if suffix is None else suffix.when(cond, tag)
    proper = F.when(tok.rlike(r"^\p{Lu}") & (F.col("_position") > 0), "NNP")
    tag = F.coalesce(F.col("_lex"), rule, proper, suffix.otherwise("NN"))
    return joined.withColumn("tag", tag).drop("_lex", "_low")


def token_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document split into word and punctuation tokens, each tagged."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "line_text"))
    lines = lines.withColumn("_key", F.struct("doc_id", "line"))
    tokens = text.token_rows(lines, "_key", "line_text").select(
        F.col("_key.doc_id").alias("doc_id"), F.col("_key.line").alias("line"), "position", "token")
    tagged = tag_tokens(tokens.withColumn("_position", F.col("position")))
    return tagged.select("doc_id", F.col("line").cast("int"), F.col("position").cast("int"), "token", "tag")


def apply_library(df: DataFrame, factory: Callable[[], Callable], in_cols: list[str], schema: str,
                  key_cols: list[str] = ()) -> DataFrame:
    """Run a caller's Python library over rows on the executors, one-to-one or one-to-many.

    ``factory`` is called once per task to load the library and returns a
    function from one input row (a dict of ``in_cols``) to an iterable of
    output dicts. Rows travel in Arrow batches; the library never sees more
    than one batch at a time.
    """
    keys = list(key_cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                for item in fn({c: rec[c] for c in in_cols}):
                    out.append({**{k: rec[k] for k in keys}, **item})
            if out:
                yield pd.DataFrame(out)

    return df.select(*keys, *[c for c in in_cols if c not in keys]).mapInPandas(run, schema)


def sentence_splitter() -> Callable:
    """A one-to-many library function: sentences of a text with their word counts (uses ``regex``)."""
    import regex

    boundary = regex.compile(r"(?<=[.!?])\s+(?=\p{Lu})")
    word = regex.compile(r"\p{L}+")

    def split(row: dict):
        text_value = row["text"] or ""
        for i, sentence in enumerate(s for s in boundary.split(text_value) if s.strip()):
            yield {"sentence_no": i, "sentence": sentence.strip(), "n_words": len(word.findall(sentence))}

    return split


def python_library_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of every document, produced by a Python text library running on the executors."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_library(docs, sentence_splitter, ["text"],
                         "doc_id long, sentence_no int, sentence string, n_words int", key_cols=["doc_id"])


_WORDS = r"""
w AS (SELECT regexp_replace(unnest(regexp_split_to_array(lower(text), '[\s\p{Z}]+')),
                            '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS word FROM documents)"""

# Ranked corpus word counts.
WORD_FREQUENCIES_SQL = f"""WITH {_WORDS},
c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' AND word NOT IN ({", ".join(f"'{s}'" for s in STOP_WORDS)})
      GROUP BY word HAVING count(*) >= {MIN_COUNT})
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c
ORDER BY n DESC, word LIMIT {TOP}"""
