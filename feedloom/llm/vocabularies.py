"""Readers for pretrained tokenizer vocabularies. This module does not train tokenizers."""

import base64
import os
from pathlib import Path

CONTINUATION_PREFIX = "##"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token ranks from a ``.tiktoken`` file. A token's rank is both its id and its merge priority."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary in WordPiece format, with continuation pieces prefixed by ``##``.

    A text file lists one piece per line. In a SentencePiece ``.model``, pieces with the leading-space
    marker are word-initial, the others are continuations, and unmarked single characters are both.
    """
    if not path.endswith(".model"):
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.lstrip("\N{LOWER ONE EIGHTH BLOCK}")
        if stripped and (stripped != piece or len(stripped) == 1):
            pieces.add(stripped)
        if stripped == piece:
            pieces.add(CONTINUATION_PREFIX + piece)
    return sorted(pieces)
