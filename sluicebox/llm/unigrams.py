"""A unigram model with add-one smoothing, used as the baseline for language model scores.

Tokens are the ASCII-lowercased words of a text, plus one end token. The vocabulary stays distributed. Its most frequent
words would be hot keys that skew a join, so they are broadcast, up to a fixed limit; the rest are joined.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.tasks import (
    Arrays,
    WorkerCachedBroadcast,
    map_texts,
    iter_text_chunks,
    select_sanitized_text,
)
from sluicebox.llm.words import Words, lengths_to_offsets, split_words
from sluicebox.runtime import materialize

END_TOKEN = ""
CHUNK_BYTES = 2**22
MAX_BROADCAST_TOKEN_BYTES = 64


def count_unigrams(docs: DataFrame) -> DataFrame:
    """Return ``(token, n)`` counts over all texts. The end token is the empty string."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            tokens = _tokenize(chunk["text"])
            yield pa.record_batch(
                {"token": tokens.distinct, "n": np.bincount(tokens.index)}
            )

    return (
        select_sanitized_text(docs)
        .mapInArrow(count_tokens, "token string, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )


def unigram_scores(
    docs: DataFrame, counts: DataFrame, max_shared: int = 2**18
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each document.

    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over the tokens. A null or empty text has only the end
    token. If ``counts`` is empty, every token is out of vocabulary and all scores are 0.
    """
    vocabulary = materialize(counts)
    freq_bucket = F.when(
        F.octet_length("token") <= MAX_BROADCAST_TOKEN_BYTES, F.floor(4 * F.log2("n"))
    ).otherwise(-1)
    histogram = sorted(
        vocabulary.groupBy(freq_bucket).agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    n_distinct = sum(row[1] for row in histogram)
    n_train = sum(row[2] for row in histogram)
    cumulative_sizes = itertools.accumulate(row[1] for row in histogram)
    cutoff_bucket = max(
        [
            -1,
            *(
                row[0]
                for row, size in zip(histogram, cumulative_sizes)
                if size > max_shared
            ),
        ]
    )
    frequent = vocabulary.filter(freq_bucket > cutoff_bucket).toArrow()
    broadcast = WorkerCachedBroadcast(
        docs.sparkSession,
        lambda: (frequent["token"].combine_chunks(), frequent["n"].to_numpy()),
    )

    def score_frequent_tokens(chunk: pa.RecordBatch) -> Arrays:
        tokens, (frequent_tokens, frequent_counts) = (
            _tokenize(chunk["text"]),
            broadcast(),
        )
        positions = (
            pc.index_in(frequent_tokens, tokens.distinct).fill_null(-1).to_numpy()
        )
        train_counts = np.zeros(len(tokens.distinct))
        train_counts[positions[positions >= 0]] = frequent_counts[positions >= 0]
        unmatched_tokens = tokens.distinct.take(
            tokens.index[(train_counts == 0)[tokens.index]]
        )
        return {
            "n_tokens": np.diff(tokens.offsets),
            "log_counts": tokens.sums(np.log10(train_counts + 1)),
            "others": pa.ListArray.from_arrays(
                lengths_to_offsets(tokens.sums(train_counts == 0)), unmatched_tokens
            ),
        }

    schema = "n_tokens long, log_counts double, others array<string>"
    partial_scores = map_texts(
        docs, score_frequent_tokens, schema, chunk_bytes=CHUNK_BYTES
    )
    indexed = materialize(
        partial_scores.withColumns(
            {"row": F.monotonically_increasing_id(), "n_others": F.size("others")}
        )
    )
    rare_tokens = indexed.select("row", F.explode("others").alias("token")).join(
        vocabulary, "token"
    )
    rare_scores = rare_tokens.groupBy("row").agg(
        F.expr("count(*) AS n_found"), F.expr("sum(log10(n + 1)) AS log_found")
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_found")
    return (
        indexed.drop("others")
        .join(rare_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_others") + F.zeroifnull("n_found")).alias(
                "n_known"
            ),
            F.lit(n_train).cast("long").alias("train_tokens"),
            (
                log_counts - F.col("n_tokens") * math.log10(n_train + n_distinct + 1)
            ).alias("base_score"),
        )
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    index = np.insert(words.index, words.offsets[1:], len(words.distinct))
    return Words(distinct, index, words.offsets + np.arange(len(words.offsets)))
