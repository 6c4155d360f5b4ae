"""SentencePiece encoding and decoding with weighted finite-state transducers.

A model compiles to a normaliser, a lexicon of its pieces and a byte fallback. Composing them with a text gives a
lattice, and the encoding is its shortest path in the tropical semiring (min, +). A unigram model weights each piece by
its negative log probability. BPE scores are merge ranks and are not additive, so BPE weights come from a filter that
only allows sequences the merges can produce. In both cases the token ids match the ``sentencepiece`` package.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillstar.errors import RequestError, SetupError
from tillstar.llm.batches import with_computed_columns
from tillstar.llm.piece_model import SPACE_MARKER, PieceModel
from tillstar.llm.transducers import Lexicon, MergeFilter, CharacterNormaliser

DEFAULT_MODEL = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0

# Repeated words within a slice of this size are encoded only once.
_SLICE_BYTES = 2 << 20


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    verify: bool = False,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and, if ``verify`` is set, ``round_trip`` (whether the ids decode to the text).

    Existing columns with these names are replaced. Texts are encoded without truncation or BOS/EOS tokens, and control
    token strings are treated as ordinary text. Empty text has no tokens, and null text gives nulls. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        columns = [ids, pc.list_value_length(ids).cast(pa.int64())]
        return [*columns, pc.equal(model.decode(ids), texts)] if verify else columns

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(
        docs,
        text_column,
        encode_batch,
        schema,
        keep_column=keep_text,
        slice_size=_SLICE_BYTES,
    )


def decode(
    encoded_df: DataFrame, model: PieceModel, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``text`` with the normalised text decoded from the token ids.

    A null list decodes to null. Control tokens and null ids produce no text, out-of-vocabulary ids decode as the
    unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    return with_computed_columns(
        encoded_df, ids_column, lambda ids: [model.decode(ids)], "text string"
    )


def load_model(path: str | None = None) -> PieceModel:
    """Load and compile a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise SetupError("name a SentencePiece model file, or set TOKENIZER_DIR")
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return compile_model(ModelProto.FromString(model_path.read_bytes()))


def compile_model(proto: ModelProto) -> PieceModel:
    """Compile a unigram or BPE model into transducers."""
    _require_supported(proto)
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    normaliser_spec = proto.normalizer_spec
    piece_to_id = {}
    piece_bytes = [b""] * len(proto.pieces)
    fallback = np.full(256, trainer_spec.unk_id, np.int32)
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            text = entry.piece.replace(SPACE_MARKER, " ")
            piece_to_id[text], piece_bytes[piece_id] = piece_id, text.encode()
        elif entry.type == piece_types.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            fallback[byte], piece_bytes[piece_id] = piece_id, bytes([byte])
    piece_bytes[trainer_spec.unk_id] = trainer_spec.unk_surface.encode()

    costs = -np.array([entry.score for entry in proto.pieces])
    merge_filter = (
        MergeFilter(piece_to_id, costs)
        if trainer_spec.model_type == TrainerSpec.BPE
        else None
    )
    return PieceModel(
        rewriter=(
            CharacterNormaliser(normaliser_spec.precompiled_charsmap)
            if normaliser_spec.precompiled_charsmap
            else None
        ),
        adds_space=normaliser_spec.add_dummy_prefix,
        squeezes_spaces=normaliser_spec.remove_extra_whitespaces,
        lexicon=Lexicon(
            {text.encode(): piece_id for text, piece_id in piece_to_id.items()}
        ),
        merge_filter=merge_filter,
        weights=np.where(merge_filter.can_form, 0.0, np.inf) if merge_filter else costs,
        spellings=pa.array(piece_bytes, pa.large_binary()),
        opens_word=np.array(
            [entry.piece.startswith(SPACE_MARKER) for entry in proto.pieces]
        ),
        unknown=trainer_spec.unk_id,
        has_bytes=trainer_spec.byte_fallback,
        fallback=fallback,
        fallback_weight=(
            0.0
            if merge_filter
            else costs[list(piece_to_id.values())].max() + UNKNOWN_PENALTY
        ),
    )


def _require_supported(proto: ModelProto) -> None:
    piece_types = ModelProto.SentencePiece
    trainer_spec = proto.trainer_spec
    unsupported = {
        "word and character models": trainer_spec.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "user-defined pieces": any(
            entry.type == piece_types.USER_DEFINED for entry in proto.pieces
        ),
        "unused pieces": any(
            entry.type == piece_types.UNUSED for entry in proto.pieces
        ),
        "spaces as suffixes": trainer_spec.treat_whitespace_as_suffix,
        "unmarked spaces": not proto.normalizer_spec.escape_whitespaces,
        "denormalisation rules": bool(proto.denormalizer_spec.precompiled_charsmap),
    }
    if any(unsupported.values()):
        raise RequestError(
            f"not supported: {', '.join(feature for feature, used in unsupported.items() if used)}"
        )
