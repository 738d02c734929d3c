"""Document scoring with a recurrent language model trained on the whole corpus.

The network's symbols are the end-of-document token, the frequent words, and suffix hash buckets
for all other words. A word's probability within its bucket comes from add-one smoothed counts over
all training tokens, so every text gets a properly normalized probability.

Documents are hash-partitioned into rounds and groups. Each group in a round trains a replica of
the network, and the exact average of the replicas initializes the next round, so the result does
not depend on input partitioning. Word counts stay in Spark: a bounded lookup table of the most
frequent words is sent to the tasks, and only the remaining words, none of them frequent in
training, are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from math import ceil, log, log10, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    when,
    xxhash64,
)

from loanloom.llm.batches import (
    to_list_array,
    valid_utf8_text,
    lengths_to_offsets,
    slice_by_bytes,
    tree_sum,
    with_arrow_columns,
)
from loanloom.llm.gru import END_TOKEN, Gru
from loanloom.session import new_scratch_path, materialize

_UNTABLED = END_TOKEN + 1
_FIRST_WORD = END_TOKEN + 2
_SUFFIX_BYTES = 3
# A long word counts as several slots in the lookup table, which bounds the table's size in bytes.
_BYTES_PER_PLACE = 64
_LONGEST_TABLED_WORD = 1 << 16
# Tokenization uses small slices, but the network needs many documents to fill its batches.
_SPLIT_BYTES, _NETWORK_BYTES = 1 << 22, 1 << 25
# Number of tokens each replica trains on between averaging steps.
_GROUP_TOKENS = 1 << 20
_MAX_ROUNDS = 32
_FIRST_RATE, _LATER_RATE = 0.02, 0.01
# Weights are quantized to multiples of this step before averaging, so the sum is order-independent.
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class _Vocabulary:
    """Lookup table of the most frequent words, in descending order of frequency.

    A token's entry is ``END_TOKEN``, ``_UNTABLED`` or its table index offset by ``_FIRST_WORD``.
    Its network symbol is looked up by entry, or by suffix bucket if it is not in the table.
    """

    words: pa.Array
    counts: np.ndarray
    entry_symbols: np.ndarray
    bucket_symbols: np.ndarray

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return entries and symbols for all tokens (end tokens included), and unmatched words."""
        entries, missing = [], []
        for rows in slice_by_bytes(texts, _SPLIT_BYTES):
            words, end_offsets = _split_words(texts[rows])
            indices = pc.index_in(words, value_set=self.words)
            missing.append(words.filter(indices.is_null()))
            word_entries = (
                indices.fill_null(_UNTABLED - _FIRST_WORD).to_numpy() + _FIRST_WORD
            )
            entries.append(np.insert(word_entries, end_offsets, END_TOKEN))
        pa.default_memory_pool().release_unused()
        entries = np.concatenate(entries)
        symbols = self.entry_symbols[entries]
        suffixes = np.concatenate([*map(_suffix_codes, missing)])
        symbols[entries == _UNTABLED] = self.bucket_symbols[
            suffixes % len(self.bucket_symbols)
        ]
        return entries, symbols, pa.concat_arrays(missing)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its corpus statistics.

    ``tokens`` and ``distinct`` count the training tokens, including one end token per document.
    A symbol's mass is the sum of the add-one smoothed counts of all words that map to it.
    """

    word_counts: DataFrame
    tokens: int
    distinct: int
    masses: np.ndarray
    lexicon: _Vocabulary
    network: Gru
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    vocabulary: int = 4096,
    buckets: int = 2039,
    hidden: int = 24,
    embedding: int = 16,
    classes: int = 56,
    tabled_words: int = 1 << 18,
) -> LanguageModel:
    """Count all words in the corpus and train the network on it for one epoch.

    Text is split on ASCII whitespace with A-Z lowercased; null text is treated as empty. The
    ``vocabulary`` most frequent words get their own symbol, and the rest are hashed into
    ``buckets`` buckets (ideally a prime). At most ``tabled_words`` words are sent to the tasks.
    Counts are exact, and the same rows produce the same model regardless of partitioning.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    end_token_count = F.sum(when(col("word").isNull(), col("count")))
    totals = counts.agg(F.sum("count"), count("*"), end_token_count).first()
    num_tokens, num_distinct, num_docs = (total or 0 for total in totals)

    table = _top_words(counts, tabled_words)
    words = table["word"].combine_chunks()
    top_counts = table["count"].to_numpy()
    vocab_size = min(vocabulary, len(words))
    # Each bucket gets one extra count, reserved for unseen words.
    bucket_masses = _bucket_masses(counts, buckets) + 1
    word_buckets = _suffix_codes(words) % buckets
    np.subtract.at(
        bucket_masses, word_buckets[:vocab_size], top_counts[:vocab_size] + 1
    )
    # The network's output classes require the symbols to be sorted by descending mass.
    masses = np.append(top_counts[:vocab_size] + 1, bucket_masses)
    mass_order = np.argsort(-masses, kind="stable")
    symbols = (np.argsort(mass_order) + END_TOKEN + 1).astype(
        np.min_scalar_type(len(masses))
    )
    masses = np.append(num_docs + 1, masses[mass_order])

    entry_symbols = np.concatenate(
        [
            [END_TOKEN, END_TOKEN],
            symbols[:vocab_size],
            symbols[vocab_size + word_buckets[vocab_size:]],
        ]
    )
    lexicon = _Vocabulary(
        words,
        np.append([num_docs, 0], top_counts),
        entry_symbols.astype(symbols.dtype),
        symbols[vocab_size:],
    )
    network = Gru.for_counts(masses, hidden, embedding, classes)
    train_lexicon = replace(lexicon, words=words.take(np.arange(vocab_size)))
    weights = _train_network(
        docs, num_tokens, train_lexicon, network, network.initial_weights(masses)
    )
    return LanguageModel(
        counts, num_tokens, num_distinct, masses, lexicon, network, weights
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the whole text plus its end token: ``unigram_score``
    under add-one smoothed counts alone, and ``score`` under the full model. Null or blank text is
    scored as a single end token. Duplicate rows and null ids each get their own output row, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    lexicon = model.lexicon
    network = model.network
    weights = model.weights
    log_counts = np.log10(lexicon.counts + 1)
    log_masses = np.log10(model.masses)

    def score_batch(texts: pa.Array) -> dict:
        entries, symbols, missing = lexicon.look_up(texts)
        offsets = np.append(0, np.flatnonzero(entries == END_TOKEN) + 1)
        log_probs = network.log_likelihoods(weights, symbols, offsets) / log(10)

        def sum_per_doc(per_token: np.ndarray) -> np.ndarray:
            return np.add.reduceat(per_token, offsets[:-1])

        doc_log_counts = sum_per_doc(log_counts[entries])
        return {
            "n_tokens": np.diff(offsets),
            "known": sum_per_doc((lexicon.counts > 0)[entries]),
            "log_counts": doc_log_counts,
            "score": log_probs + doc_log_counts - sum_per_doc(log_masses[symbols]),
            "missing": to_list_array(
                missing, lengths_to_offsets(sum_per_doc(entries == _UNTABLED))
            ),
        }

    schema = "n_tokens bigint, known bigint, log_counts double, score double, missing array<string>"
    scored = with_arrow_columns(
        docs.select("doc_id", "text"), score_batch, schema, slice_bytes=_NETWORK_BYTES
    )
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        scored.select("row", explode("missing").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(F.log10(col("count") + 1)).alias("more"),
        )
    )
    log_normalizer = col("n_tokens") * log10(model.tokens + model.distinct + 1)
    rare_log_counts = coalesce("more", lit(0.0))
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("more_known", lit(0))).alias("n_known"),
        (col("log_counts") + rare_log_counts - log_normalizer).alias("unigram_score"),
        (col("score") + rare_log_counts).alias("score"),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one flat array, and each text's end offset in it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_empty = pc.binary_length(words).to_numpy() == 0
    end_offsets = np.cumsum(word_lists.value_lengths().to_numpy())
    non_empty_words = words.filter(~is_empty) if is_empty.any() else words
    return non_empty_words, end_offsets - np.searchsorted(
        np.flatnonzero(is_empty), end_offsets
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per batch. A null word represents the end-of-document token."""
    for batch in batches:
        texts = batch["text"]
        words = [
            _split_words(texts[rows])[0] for rows in slice_by_bytes(texts, _SPLIT_BYTES)
        ]
        counts = pc.value_counts(
            pa.chunked_array([*words, pa.nulls(len(texts), texts.type)])
        )
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _top_words(counts: DataFrame, most: int) -> pa.Table:
    """Return the most frequent words that fit in ``most`` slots, keeping or dropping ties together."""
    eligible = counts.filter(octet_length("word") <= _LONGEST_TABLED_WORD)
    total_slots = F.sum(F.ceil(octet_length("word") / _BYTES_PER_PLACE))
    histogram = (
        eligible.groupBy("count").agg(total_slots).orderBy(desc("count")).take(most)
    )
    cutoff = np.searchsorted(
        np.cumsum([slots for _, slots in histogram]), most, "right"
    )
    table = eligible.filter(
        col("count") >= histogram[cutoff - 1][0] if cutoff else lit(False)
    )
    return table.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _suffix_codes(words: pa.Array) -> np.ndarray:
    """Encode each word's trailing bytes as an integer, matching ``_suffix_code_column``."""
    _, offsets, data = words.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset :][: len(words) + 1]
    data = np.frombuffer(data or b"\0", np.uint8)
    codes = np.zeros(len(words), np.int32)
    for i in range(_SUFFIX_BYTES):
        positions = bounds[1:] - 1 - i
        codes += (
            data.take(positions, mode="clip") * (positions >= bounds[:-1])
        ).astype(np.int32) << 8 * i
    return codes


def _suffix_code_column(word: Column) -> Column:
    return conv(right(F.hex(word), lit(2 * _SUFFIX_BYTES)), 16, 10).cast("int")


def _bucket_masses(counts: DataFrame, buckets: int) -> np.ndarray:
    per_bucket = counts.dropna(subset="word").groupBy(
        _suffix_code_column(col("word")) % buckets
    )
    masses = np.zeros(buckets, np.int64)
    for bucket, mass in per_bucket.agg(F.sum(col("count") + 1)).collect():
        masses[bucket] = mass
    return masses


def _train_network(
    docs: DataFrame,
    num_tokens: int,
    lexicon: _Vocabulary,
    network: Gru,
    weights: np.ndarray,
) -> np.ndarray:
    """Encode the texts once, write them partitioned by round, and train on each round in order."""
    num_rounds = min(ceil(sqrt(num_tokens / _GROUP_TOKENS)), _MAX_ROUNDS) or 1
    num_groups = ceil(num_tokens / _GROUP_TOKENS / num_rounds) or 1

    def encode(texts: pa.Array) -> dict:
        symbols = lexicon.look_up(texts)[1]
        sequences = np.split(symbols, np.flatnonzero(symbols == END_TOKEN)[:-1] + 1)
        return {"symbols": [sequence.tobytes() for sequence in sequences]}

    encoded = with_arrow_columns(
        docs.select("doc_id", "text"),
        encode,
        "symbols binary",
        slice_bytes=_SPLIT_BYTES,
    )
    train_df = encoded.select("symbols", xxhash64("doc_id", "symbols").alias("lot"))
    scratch_path = new_scratch_path(docs.sparkSession)
    train_df.withColumn("round", pmod("lot", num_rounds)).write.parquet(
        scratch_path, partitionBy="round"
    )
    train_df = docs.sparkSession.read.schema(
        "symbols binary, lot long, round int"
    ).parquet(scratch_path)
    train_df = train_df.withColumn("group", pmod(F.hash("lot"), num_groups))
    for round_idx in range(num_rounds):
        round_df = train_df.filter(col("round") == round_idx).repartitionById(
            num_groups, "group"
        )
        round_df = round_df.sortWithinPartitions("lot", "symbols").select(
            "group", "symbols"
        )
        rate = _LATER_RATE if round_idx else _FIRST_RATE
        weights = _train_and_average(
            round_df, lexicon.entry_symbols.dtype, network, weights, rate
        )
    return weights


def _train_and_average(
    sorted_df: DataFrame,
    symbol_dtype: np.dtype,
    network: Gru,
    start: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Train one replica per group from the ``start`` weights and return the averaged weights."""
    max_buffer_bytes = 4 * _GROUP_TOKENS * symbol_dtype.itemsize

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group_rows in groupby(rows, itemgetter(0)):
            weights, buffer = start.copy(), bytearray()
            for _, symbols in group_rows:
                if len(buffer) >= max_buffer_bytes:
                    network.train(weights, np.frombuffer(buffer, symbol_dtype), rate)
                    buffer = bytearray()
                buffer += symbols
            network.train(weights, np.frombuffer(buffer, symbol_dtype), rate)
            yield np.append(np.rint(weights / _WEIGHT_STEP).astype(np.int64), 1)

    total = tree_sum(sorted_df, train_replicas, (len(start) + 1,), np.int64)
    return (
        (total[:-1] * _WEIGHT_STEP / total[-1]).astype(np.float32)
        if total[-1]
        else start
    )
