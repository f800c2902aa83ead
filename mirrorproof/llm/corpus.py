"""Load the tables in a corpus folder and the models used by the predefined jobs."""

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from mirrorproof.llm.decontamination import Benchmark
from mirrorproof.llm.pieces import PieceModel
from mirrorproof.llm.token_counts import ByteVocabulary
from mirrorproof.llm.toxicity import ToxicityModel
from mirrorproof.llm.toxicity_training import fit_toxicity

FOLDS = 5

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class Corpus:
    """The Parquet tables of one corpus folder."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id, text, lang, source, n_chars``."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """The pages table: ``page_id, url, html``."""
        return self._read("pages")

    @property
    def benchmark(self) -> Benchmark:
        """The benchmark items (``item_id, text``) that must be excluded from training."""
        return Benchmark(self._read("benchmark"))

    @property
    def training_labels(self) -> DataFrame:
        """The labels (``doc_id, quality, toxic``), excluding documents held out for evaluation."""
        return self._read("labels").where(~held_out())

    def toxicity_model(self) -> ToxicityModel:
        """Fit a toxicity model on the training labels."""
        return fit_toxicity(self.documents, self.training_labels)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def load_sentencepiece_model(folder: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceModel.load(_resolve_tokenizer_dir(folder) / SENTENCEPIECE_MODEL_FILE)


def load_byte_vocabulary(folder: str | None = None) -> ByteVocabulary:
    """Load the byte-level BPE ranks from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteVocabulary.load(_resolve_tokenizer_dir(folder) / BYTE_VOCABULARY_FILE)


def _resolve_tokenizer_dir(folder: str | None) -> Path:
    if not (folder := folder or os.environ.get(TOKENIZER_ENV_VAR)):
        raise ValueError(
            f"set {TOKENIZER_ENV_VAR} to the folder that holds the tokenizer files"
        )
    return Path(folder)
