"""Jobs that apply the corpus operators to a directory of tables and return per-record results.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    raise_error,
    sha2,
    size,
    try_element_at,
    when,
)

from tapstand.llm import (
    bpe,
    jaccard,
    language,
    mixing,
    neighbours,
    sharding,
    toxicity,
    warc,
)
from tapstand.llm.tables import read_corpus
from tapstand.sources.outputs import Output

log = logging.getLogger(__name__)


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a mixed stream, capping source weights at twice the mean.

    ``in_mix`` flags the slots that match the target mix. The rest is surplus from large sources.
    """
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "source")
    weights = mixing.cap_source_weights(mixing.count_blocks(documents))
    scheduled = mixing.mix_sources(documents, weights)
    return scheduled.withColumn(
        "in_mix", col("slot") < mixing.count_required_slots(weights)
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pages as WARC files, then read them back and return each page's record."""
    pages = read_corpus(spark, data_dir, "pages")
    with Output.of_job(spark, "warc", output_dir).publish() as staging:
        archives = warc.write_warc(pages, staging.folder)
    records = warc.list_records(warc.read_warc(archives))
    error = coalesce("error", when(~col("digest_matches"), "wrong payload digest"))
    integrity_check = when(
        error.isNotNull(), raise_error(concat_ws(": ", "path", error))
    )
    return records.filter(
        integrity_check.otherwise(col("record_type") != "warcinfo")
    ).select(
        warc.key_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.key_of("refers_to").alias("refers_to"),
        "n_chunks",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find ``k`` nearest neighbours for each embedding whose id is divisible by ``query_every``."""
    items = read_corpus(spark, data_dir, "embeddings")
    queries = items.filter(col("vec_id") % query_every == 0)
    search = neighbours.nearest_neighbours(items, queries, k)
    search_stats = search.n_curves, search.reach, search.probe_recall
    log.info(
        "%d curves, searched %d places to either side, had a recall of %.3f",
        *search_stats
    )
    return search.neighbours.withColumnRenamed("item_id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard index of 0.8 or more.

    ``n_links`` counts the other documents that meet this threshold with each document.
    """
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    return jaccard.jaccard_join(documents)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, with a third of the documents held out of training."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    documents = documents.withColumn("held_out", _fold(3) == 1)
    models = language.fit_language_models(documents.filter("NOT held_out"))
    predicted = language.identify_language(documents, models)
    return predicted.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out of training."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    held_out = _fold(5) == 0
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to balanced shards by id, and report the assignment with one more shard."""
    content = coalesce(col("text").cast("binary"), lit(b""))
    metadata = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scale_out_shard = sharding.rendezvous_shard("doc_id", n_shards + 1)
    return sharding.assign_shards(metadata, n_shards).withColumn(
        "grown_shard", scale_out_shard
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded bytes."""
    documents = read_corpus(spark, data_dir, "documents", spread=True)
    ids_text = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(documents, bpe.load_tokenizer(ranks_path)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_text, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0)).alias("last_offset"),
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
