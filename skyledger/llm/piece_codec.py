"""SentencePiece BPE encoding with a dynamic-programming prefix table, and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: running BPE on their concatenation yields the same two pieces. Dropping the last piece
of a valid encoding therefore leaves a valid encoding, and each prefix of a text has a unique last
piece. The encoder selects it from the Aho-Corasick matches ending at that position, then backtracks
through the table. This runs in linear time regardless of word length. The sentencepiece library is
only used to load the model.
"""

import codecs
from array import array
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from skyledger.llm.pieces import SPACE_MARK, Vocabulary, normalize_documents, load_model
from skyledger.llm.ragged import Ragged
from skyledger.llm.tasks import WordCache, map_slices

MAX_CACHED_PAIRS = 500_000
_NO_MERGE = float("-inf")


class PrefixTableEncoder:
    """Linear-time BPE encoder for normalised text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def _merge(self, text: str) -> list[str]:
        """Run naive BPE on a short text, merging the highest-scoring pair (leftmost on ties)."""
        symbols = list(text)
        get_score = self._vocabulary.scores.get
        while len(symbols) > 1:
            scores = [
                get_score(left + right, _NO_MERGE)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == _NO_MERGE:
                break
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols

    def _compatible(self, left: str, right: str) -> bool:
        is_compatible = self._verdicts.get((left, right))
        if is_compatible is None:
            if len(self._verdicts) >= MAX_CACHED_PAIRS:
                self._verdicts.clear()
            is_compatible = self._verdicts[left, right] = (
                self._merge(left + right)[-1] == right
            )
        return is_compatible

    def last_pieces(self, text: str) -> list[str]:
        """Return the last piece in the encoding of each prefix, indexed by prefix length.

        If no multi-character piece is compatible, the last piece must be the final character.
        """
        table, resolved_position = ["", *text], -1
        for position, piece in self._automaton.iter(text):
            if position != resolved_position and self._compatible(
                table[position + 1 - len(piece)], piece
            ):
                table[position + 1], resolved_position = piece, position
        return table

    def encode(self, text: str) -> array:
        """Encode text to token ids. Out-of-vocabulary characters fall back to UTF-8 bytes."""
        table = self.last_pieces(text)
        end = len(text)
        ids = array("i")
        while end:
            piece = table[end]
            if (token_id := self._vocabulary.ids.get(piece)) is not None:
                ids.append(token_id)
            else:
                ids.extend(
                    self._vocabulary.byte_ids[byte] for byte in reversed(piece.encode())
                )
            end -= len(piece)
        ids.reverse()
        return ids


def _require_plain_bpe(
    model: SentencePieceProcessor, encoder: PrefixTableEncoder
) -> None:
    """Raise ValueError if the encoder and the library disagree on a probe text.

    This detects unigram models and user-defined symbols, which are assigned the lowest ids.
    """
    pieces = map(model.id_to_piece, range(min(model.vocab_size(), 2000)))
    probe = "".join(pieces).replace(SPACE_MARK, " ")
    if encoder.encode(f" {probe}").tolist() != model.encode(probe):
        raise ValueError("only plain BPE models are supported")


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and token `ids` matching the sentencepiece library, without BOS or EOS.

    Requires no shuffle and returns one row per input row, including duplicates and null ids. Null
    and empty texts produce no tokens, and long texts are not truncated. Tied merges are applied
    leftmost first.
    """
    model = load_model(model_path)
    vocabulary = Vocabulary.of(model)
    encoder = PrefixTableEncoder(vocabulary)
    dtype = np.min_scalar_type(model.vocab_size())
    cache = WordCache(documents.sparkSession, dtype, width=11)
    _require_plain_bpe(model, encoder)

    def encode_words(words: list[str]) -> Ragged:
        ids = Ragged.from_bytes(
            [encoder.encode(word).tobytes() for word in words], np.intc
        )
        return Ragged(ids.values.astype(dtype), ids.bounds)

    def encode_texts(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        words = vocabulary.pre_tokens(texts)
        return (
            doc_ids,
            words.codes.expand(cache.apply(encode_words, words.distinct)).to_lists(),
        )

    return map_slices(
        normalize_documents(documents), encode_texts, "doc_id long, ids array<int>"
    )


@dataclass(frozen=True)
class _Decoder:
    """Decodes token ids using lookup tables of their surface bytes and byte-piece flags."""

    surfaces: Ragged
    is_byte: np.ndarray

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "_Decoder":
        def get_surface_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            if model.is_control(token_id) or model.is_unknown(token_id):
                return model.decode([token_id]).encode()
            return piece.replace(SPACE_MARK, " ").encode()

        token_ids = range(model.vocab_size())
        surfaces = Ragged.from_bytes(
            [get_surface_bytes(token_id) for token_id in token_ids], np.uint8
        )
        return cls(
            surfaces, np.array([model.is_byte(token_id) for token_id in token_ids])
        )

    def _mend(self, ids: np.ndarray) -> str:
        """Decode each run of byte pieces separately, replacing each invalid byte with U+FFFD."""
        codecs.register_error("bytewise", lambda error: ("\ufffd", error.start + 1))
        runs = (run for _, run in groupby(ids.tolist(), self.is_byte.__getitem__))
        run_bytes = (
            b"".join(self.surfaces[token_id].tobytes() for token_id in run)
            for run in runs
        )
        return "".join(run.decode(errors="bytewise") for run in run_bytes)

    def decode(self, ids: Ragged, unknown_id: int) -> list[str]:
        """Decode each row to text, stripping the leading space added during encoding."""
        is_control = self.surfaces.sizes == 0
        texts = []
        for row, row_bytes in zip(ids, ids.expand(self.surfaces)):
            control_mask = is_control[row]
            has_byte_after_control = self.is_byte[row[1:][control_mask[:-1]]].any()
            try:
                text = (
                    self._mend(row)
                    if has_byte_after_control
                    else row_bytes.tobytes().decode()
                )
            except UnicodeDecodeError:
                text = self._mend(row)
            first_id = row[control_mask.argmin()] if text else unknown_id
            starts_with_normal_piece = (
                first_id != unknown_id and not self.is_byte[first_id]
            )
            texts.append(text.removeprefix(" ") if starts_with_normal_piece else text)
        return texts


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`, matching the sentencepiece library.

    Returns one row per input row. Null lists are treated as empty. Null and out-of-range token ids
    are dropped from both `ids` and `text`.
    """
    model = load_model(model_path)
    decoder = _Decoder.of(model)
    unknown_id = model.unk_id()
    vocab_size = model.vocab_size()

    def decode_lists(doc_ids: pa.Array, id_lists: pa.ListArray) -> tuple:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = Ragged.of_sizes(
            flat_ids, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if not (is_valid := (flat_ids >= 0) & (flat_ids < vocab_size)).all():
            ids = Ragged.of_sizes(
                flat_ids[is_valid], ids.sums(is_valid.astype(np.int64))
            )
        return doc_ids, ids.to_lists(), decoder.decode(ids, unknown_id)

    schema = "doc_id long, ids array<int>, text string"
    return map_slices(encoded_df.select("doc_id", "ids"), decode_lists, schema)
