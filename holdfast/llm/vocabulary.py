"""Byte-level BPE vocabularies, loaded from ``tokenizers`` JSON or a tiktoken rank file."""

import base64
import json
import os
from dataclasses import dataclass, field
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers


def _build_byte_alphabet() -> str:
    """Map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return "".join(
        chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)
    )


BYTE_ALPHABET = _build_byte_alphabet()
_BYTES_BY_CHARACTER = {
    ord(character): byte for byte, character in enumerate(BYTE_ALPHABET)
}


def bytes_to_token(content: bytes) -> str:
    """Encode bytes as a token string in the byte-level BPE alphabet."""
    return content.decode("latin-1").translate(BYTE_ALPHABET)


def token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTES_BY_CHARACTER).encode("latin-1")


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer and its vocabulary size, small enough to ship in a task closure."""

    definition: str = field(repr=False)
    size: int

    @classmethod
    def from_json(cls, path: str | Path) -> "Vocabulary":
        """Load a lossless BPE tokenizer that uses the standard byte-level pre-tokenizer regex.

        As in ``tokenizers``, a special token that appears literally in the text is encoded as its id.
        """
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_lossless = (
            config["model"].get("type", "BPE") == "BPE"
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"] or config["model"].get("dropout")
            )
            and not (config["normalizer"] or config["truncation"] or config["padding"])
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        )
        if not is_lossless:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = [
            *config["model"]["vocab"].values(),
            *(token["id"] for token in added_tokens),
        ]
        return cls(definition, max(token_ids) + 1)

    @classmethod
    def from_ranks(cls, path: str | Path) -> "Vocabulary":
        """Load a tiktoken file with one base64 token and rank per line, without special tokens.

        A rank file allows any two tokens to merge if their concatenation is a token, lowest rank
        first, so every such pair becomes a merge rule in rank order.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            bytes_to_token(base64.b64decode(token)): int(rank)
            for token, rank in filter(None, lines)
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        return cls(tokenizer.to_str(), max(ranks.values()) + 1)
