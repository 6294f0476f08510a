"""Corpus table readers and settings. Each table is a file or directory named ``<table>.parquet``."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.bpe import ByteBpe
from feedlens.llm.columns import labelled_sample
from feedlens.llm.toxicity import SeverityModel, fit_severity_model

TOKENIZER_FILE = "byte_bpe_50k.json"

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHT_CYCLE = (5, 2, 1)

# Manual labels are binary; toxic documents are split into this many severity grades: mild, strong and severe.
TOXIC_GRADES = 3


@dataclass(frozen=True)
class Corpus:
    """Reader for the Parquet tables in a corpus directory."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Manual labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def severity_model(self, max_examples: int = 20_000) -> SeverityModel:
        """Fit the toxicity model on at most ``max_examples`` of the labelled documents."""
        examples = labelled_sample(self.documents, self.labels, "toxic", max_examples)
        return fit_severity_model(
            examples, top_grade_steps=TOXIC_GRADES, max_examples=max_examples
        )


def load_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the corpus tokenizer from ``folder``, falling back to the TOKENIZER_DIR environment variable."""
    return ByteBpe.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
