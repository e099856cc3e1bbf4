"""From raw documents to a filtered, deduplicated, mixed and tokenised training stream.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns.

    python corpus_pipeline.py corpus/ out/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, struct

from tapstand.llm import bpe, jaccard, language, mixing, toxicity
from tapstand.llm.tables import read_corpus
from tapstand.session import build_session, size_shuffle_partitions
from tapstand.sources.files import Location
from tapstand.sources.outputs import Output


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in the corpus."""
    classified_df = language.identify_language(
        _wrap_documents(docs, "text"), language.fit_language_models(docs)
    )
    return classified_df.filter("NOT rejected").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Without labels, keep all."""
    model = toxicity.fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    scored_df = toxicity.score_toxicity(_wrap_documents(docs, "text"), model)
    return scored_df.filter(col("toxicity") < toxicity.THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each source's weight at twice the mean.

    Mixing stops when the other sources are exhausted, so excess rows from a dominant source are
    dropped. Rows are returned in interleaved order. Null is treated as its own source.
    """
    weights = mixing.cap_source_weights(mixing.count_blocks(docs))
    scheduled_df = mixing.mix_sources(
        _wrap_documents(docs, "doc_id", "source"), weights
    )
    mixed_df = scheduled_df.filter(col("slot") < mixing.count_required_slots(weights))
    return mixed_df.orderBy("slot", "doc_id").select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and record in ``round_trips`` whether decoding restores it.

    Spark does not guarantee file read order, so sort by ``stream_file`` and ``stream_row`` to
    recover the interleaved order. Both are null if the documents are not read from files. Null
    text produces no tokens.
    """
    file_metadata = lit(None).cast("struct<file_name: string, row_index: long>")
    if docs.inputFiles():
        file_metadata = docs.metadataColumn("_metadata")
    order_cols = file_metadata.file_name.alias(
        "stream_file"
    ), file_metadata.row_index.alias("stream_row")
    text_df = docs.select("doc_id", "lang", "source", *order_cols, "text")
    return bpe.round_trip(text_df, bpe.load_tokenizer(), offsets=False).select(
        *text_df.drop("text").columns,
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded_text") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, publish each stage's output, and return the tokens."""
    docs = read_corpus(spark, sf_dir, "documents", spread=True)
    with Output.of_job(spark, "corpus", output_dir).publish() as staging:
        for name, stage in STAGES:
            docs = staging.write(name, stage(spark, docs, sf_dir))
            staging.report(**{f"rows_after_{name}": docs.count()})
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder to publish each stage's table in")
    options = parser.parse_args()
    spark = build_session()
    size_shuffle_partitions(spark, Location(spark, options.data_dir).size())
    run(spark, options.data_dir, options.output_dir)
    print(Output(spark, options.output_dir).current().read_report())


def _wrap_documents(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` plus a ``document`` struct that preserves the original row."""
    return docs.select(*required_cols, struct("*").alias("document"))


if __name__ == "__main__":
    main()
