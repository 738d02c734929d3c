"""Report queries that run each corpus operator on a folder of document and embedding tables."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_sum,
)

from loanloom.llm.bpe import WordBpe, resolve_tokenizer_path, with_round_trip
from loanloom.llm.columns import salted_join, text_or_empty
from loanloom.llm.decontamination import with_benchmark_matches
from loanloom.llm.language_id import fit_language_identifier, with_language
from loanloom.llm.lm_scoring import fit_language_model, score_documents
from loanloom.llm.pii import KINDS, fit_pii_model, made_up_examples, with_pii
from loanloom.llm.sharding import assign_shards
from loanloom.llm.simhash import near_duplicate_groups
from loanloom.llm.token_counts import SpanTokenizer, sentence_spans, with_token_counts
from loanloom.llm.toxicity import (
    fit_toxicity_model,
    join_toxicity_labels,
    with_toxicity,
)
from loanloom.llm.vector_codes import fit_codebooks, encode_vectors
from loanloom.llm.whitening import fit_whitening, whiten_vectors
from loanloom.session import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the certain ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return with_pii(
        read_table(spark, folder), fit_pii_model(made_up_examples(spark))
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches as ``item:distance``."""
    with_matches = with_benchmark_matches(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    items = transform(
        "matches", lambda match: concat_ws(":", match.item_id, match.distance)
    )
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        array_join(items, ",").alias("items"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, folder), shingle_words=3, max_distance=3
    )
    fingerprint = format_string("%016x", "simhash").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the documents."""
    docs = read_table(spark, folder)
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    return assign_shards(read_table(spark, folder), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the documents."""
    docs = read_table(spark, folder)
    held_out = _in_fold(2, of=4)
    return with_language(docs, fit_language_identifier(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "rejected",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 4/5 of the labels."""
    docs = read_table(spark, folder)
    held_out = _in_fold(0, of=5)
    labelled = join_toxicity_labels(
        docs.filter(~held_out), read_table(spark, folder, "labels")
    )
    return with_toxicity(docs, fit_toxicity_model(labelled)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, folder), tokenizers).drop("token_ids")


def tokenize_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the ``token_digests`` columns plus ``token_ids``."""
    return with_round_trip(
        docs, WordBpe(resolve_tokenizer_path(WORD_TOKENIZER, tokenizers))
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def sentence_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence.

    A token that crosses a sentence boundary counts toward the sentence it overlaps most.
    """
    tokenizer = SpanTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers))
    with_counts = with_token_counts(
        read_table(spark, folder), sentence_spans(text_or_empty()), tokenizer
    )
    return with_counts.select(
        "doc_id",
        "n_tokens",
        size("section_tokens").alias("n_sentences"),
        "n_crossing",
        col("section_tokens").alias("sentence_tokens"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's 4-byte code, its quantization error and its label's total error."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors, parts=4, entries=256, rounds=4, scale=1024)
    digest = sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    # Wrap the label in a struct to make the join null-safe.
    encoded = encode_vectors(vectors, codebooks).withColumn("label", struct("label"))
    encoded = materialize(encoded.select("vec_id", "label", "code", "code_error"))
    label_errors = encoded.groupBy("label").agg(
        try_sum("code_error").alias("label_error")
    )
    return salted_join(encoded, label_errors, "label", "vec_id").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        col("code_error").alias("error"),
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's first four whitened coordinates, one row per component."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components=4, scale=256)
    coordinates = posexplode("whitened").alias("index", "whitened")
    return (
        whiten_vectors(vectors, model)
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (col("index") + 1).alias("component"),
            lit(model.mean.count).cast("long").alias("n"),
            col("deviation").try_cast("long").alias("deviation"),
            "whitened",
            lit(model.explained.tolist())
            .cast("array<double>")[col("index")]
            .alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, so other tools can reproduce the split.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
