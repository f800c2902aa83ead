"""Convert raw documents to token IDs for training.

    spark-submit --py-files mirrorproof.zip corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage writes a Parquet table that the next stage reads. Losing an executor therefore only
reruns tasks of the current stage, and the records each stage dropped can be inspected later.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, size

from mirrorproof.llm.corpus import Corpus, load_sentencepiece_model
from mirrorproof.llm.decontamination import drop_contaminated
from mirrorproof.llm.pieces import encode_pieces
from mirrorproof.llm.pii import bootstrap_pii, redact_pii
from mirrorproof.llm.simhash import drop_near_duplicates
from mirrorproof.llm.toxicity import drop_toxic
from mirrorproof.plans.staging import new_run_path
from mirrorproof.session import session_builder


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_model())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group; null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null if the text is null)."""
    redacted = redact_pii(docs, bootstrap_pii(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``offsets``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    encoded = encode_pieces(docs, load_sentencepiece_model(), with_decoded=True)
    summary_columns = {
        "n_tokens": size("ids").cast("long"),
        "lossless": expr("decoded = coalesce(text, '')"),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``<out>/<stage>``.

    Returns the final table. Extra columns are preserved, and empty input yields empty output.
    """
    out = out or new_run_path(spark, "corpus")
    docs = Corpus(spark, sf_dir).documents
    for stage_name, transform in STAGES:
        stage_df = transform(spark, docs, sf_dir)
        stage_df.write.parquet(f"{out}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{out}/{stage_name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the final document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out", help="new folder for the table of each stage")
    options = parser.parse_args()
    tokenized = run(
        session_builder("corpus pipeline").getOrCreate(), options.corpus, options.out
    )
    tokenized.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
