"""Convert raw documents to training tokens: filter toxicity, deduplicate, redact secrets, mix sources, tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last preserve
the input columns. Null and empty texts pass through the first three stages unchanged and are dropped by source
mixing, which samples by word count. All five stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe
from feedlens.llm.corpus import SOURCE_WEIGHT_CYCLE, Corpus, load_tokenizer
from feedlens.llm.jaccard import drop_near_duplicates
from feedlens.llm.mixing import cyclic_weights, mix_sources
from feedlens.llm.secrets import redact_secrets
from feedlens.llm.toxicity import score_toxicity
from feedlens.plans.workspace import ScratchTable
from feedlens.session import create_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the corpus's manual labels. Keep all rows if it has none."""
    scored = score_toxicity(_pack_rows(docs), Corpus(spark, sf_dir).severity_model())
    return scored.where(~F.col("toxic")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per cluster. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the text column. No rows are dropped, and rows without secrets are unchanged."""
    row, redacted = F.col("row"), F.col("redacted")
    updated_row = row.withField("text", redacted)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length(redacted).cast("long"))
    rows = redact_secrets(_pack_rows(docs)).select(
        F.when(redacted.isNull(), row).otherwise(updated_row).alias("row")
    )
    return rows.select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch that samples it, with the same id."""
    mixed = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    encoded = bpe.encode(docs, load_tokenizer())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus's documents.

    Each stage's output is written to the shared directory as Parquet and read back, then the previous one is deleted.
    """
    (_, first_stage), *remaining_stages = STAGES
    table = ScratchTable(first_stage(spark, Corpus(spark, sf_dir).documents, sf_dir))
    for _, stage in remaining_stages:
        table.save(stage(spark, table.rows, sf_dir))
    return table.rows


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all input columns, so columns added later cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of token ids")
    arguments = parser.parse_args()
    run(create_session(), arguments.corpus).write.parquet(arguments.output)
