"""SentencePiece model loading, vocabulary lookup, normalisation and pre-tokenization."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.ragged import Ragged
from skyledger.llm.tasks import select_texts
from skyledger.llm.words import TokenizedBatch, split_at_boundaries

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_NORMALISER_TEST_TEXT = (
    "  A\t\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\n "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_model(path: str) -> SentencePieceProcessor:
    """Load a lossless model: it must have byte fallback and only normalise by prefixing a space."""
    model = SentencePieceProcessor(model_file=path)
    if model.normalize(_NORMALISER_TEST_TEXT) != f" {_NORMALISER_TEST_TEXT}".replace(
        " ", SPACE_MARK
    ):
        raise ValueError(f"{path} normalises text, which is not supported")
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{path} has no byte fallback, which is not supported")
    return model


@dataclass(frozen=True)
class Vocabulary:
    """A model's normal pieces, with `SPACE_MARK` replaced by a space, and its 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    apart: np.ndarray

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "Vocabulary":
        """Build the vocabulary from a loaded model."""
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = {
            model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in range(model.vocab_size())
            if not any(is_special(token_id) for is_special in special_checks)
        }
        scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in ids), np.uint8
        )
        is_boundary = np.ones((256, 256), bool)
        is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
        is_boundary[:, 0x80:0xC0] = (
            False  # Never split before a UTF-8 continuation byte.
        )
        return cls(ids, scores, byte_ids, is_boundary.ravel())

    def pre_tokens(self, texts: pa.Array) -> TokenizedBatch:
        """Split `normalize_documents` texts between characters never adjacent in any piece.

        Each pre-token can be encoded independently, and a few distinct ones cover most of any text.
        """
        text_bytes = Ragged.from_binary(texts)
        byte_pairs = (
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        return split_at_boundaries(text_bytes, self.apart[byte_pairs])


def normalize_documents(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, replacing `SPACE_MARK` with a space and adding a leading space.

    Null and empty texts become empty strings.
    """
    normalized_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(SPACE_MARK), F.lit(" "))
    )
    return select_texts(documents).withColumn(
        "text", F.when(F.col("text") != "", normalized_text).otherwise("")
    )
