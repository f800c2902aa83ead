"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text."""

from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col, struct
from sentencepiece import SentencePieceProcessor

from mirrorproof.llm.arrays import counts_to_offsets, to_list_array, to_struct_array
from mirrorproof.llm.frames import with_struct_fields
from mirrorproof.llm.normalizer import Normalizer, without_normalization
from mirrorproof.llm.tasks import prepare_workers, broadcast_model, make_text_udf


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model."""

    serialized: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Read a model file. The file only needs to exist on the driver."""
        return cls(Path(path).read_bytes())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``text`` and the UTF-8 byte offsets of the token boundaries."""
        normalized, source_offsets = self._normalizer.normalize(text.encode())
        ids = np.array(self._segmenter.encode(normalized), np.int32)
        byte_lengths = self._widths[ids]
        if (unk_indices := np.flatnonzero(ids == self._segmenter.unk_id())).size:
            pieces = self._segmenter.encode(normalized.decode(), out_type=str)
            byte_lengths[unk_indices] = [len(pieces[i].encode()) for i in unk_indices]
        return ids, source_offsets[counts_to_offsets(byte_lengths)]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        offsets = counts_to_offsets(pc.list_value_length(ids).to_numpy()).tolist()
        flat_ids = ids.flatten().to_numpy()
        texts = [
            self._decoder.decode(flat_ids[start:end].tolist())
            for start, end in pairwise(offsets)
        ]
        return pa.array([text or "" for text in texts], pa.string())

    @cached_property
    def _normalizer(self) -> Normalizer:
        return Normalizer.of_model(self.serialized)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=without_normalization(self.serialized)
        )

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _widths(self) -> np.ndarray:
        """The number of bytes of normalised text that each token id covers."""
        ids = list(range(self._segmenter.vocab_size()))
        byte_lengths = [
            len(piece.encode()) for piece in self._segmenter.id_to_piece(ids)
        ]
        return np.where(self._segmenter.is_byte(ids), 1, byte_lengths)


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    text: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full text, without BOS or EOS, and their byte ``offsets``.

    Piece ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]`` of the original text, before
    normalisation. If one character produces several pieces, the last gets its span and the others
    get empty spans. A null or empty text has no ids and the single offset 0.
    ``with_decoded`` also adds the ``decoded`` text in the same pass. No shuffle is required.
    """
    model_broadcast = broadcast_model(
        documents.sparkSession, PieceModel(model.serialized)
    )

    def encode(texts: list[str]) -> pa.StructArray:
        ids, offsets = (
            to_list_array(
                counts_to_offsets(list(map(len, arrays))), np.concatenate(arrays)
            )
            for arrays in zip(*map(model_broadcast.value.encode, texts))
        )
        extra_fields = (
            {"decoded": model_broadcast.value.decode(ids)} if with_decoded else {}
        )
        return to_struct_array(ids=ids, offsets=offsets, **extra_fields)

    schema = "ids array<int>, offsets array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(
        documents, make_text_udf(encode, schema, streamed=True)(text)
    )


def decode_pieces(encoded: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add the ``decoded`` text of each array of token ids.

    Null arrays decode to an empty string and null ids are skipped. Out-of-vocabulary ids raise.
    """
    prepare_workers()
    model_broadcast = broadcast_model(
        encoded.sparkSession, PieceModel(model.serialized)
    )

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return model_broadcast.value.decode(id_lists)

    non_null_ids = array_compact(coalesce(col(ids).cast("array<int>"), array()))
    return with_struct_fields(encoded, struct(decode(non_null_ids).alias("decoded")))
