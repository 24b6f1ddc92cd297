"""A byte-level BPE vocabulary, loaded from the tokenizers library's ``tokenizer.json`` format."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import count, pairwise

import regex

# The split pattern of the ByteLevel pre-tokenizer when use_regex is enabled.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in token strings. The rest map to code points starting at 256.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_TOMBSTONE = -1


class Vocabulary:
    """Holds a tokenizer's tokens, merges, normalizers and pre-tokenizer.

    Unsupported settings raise ``ValueError``, so token IDs never silently differ from the library's.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, added = spec["model"], spec["added_tokens"]
        _require_supported(model["type"] == "BPE", f"the model {model['type']}")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token[option] for token in added), f"{option} on added tokens"
            )
        decoder = spec["decoder"] and spec["decoder"]["type"]
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")

        ids = model["vocab"]
        alphabet = _byte_level_alphabet()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [ids[left + right] for left, right in pairs]
        self._inner_ids = [ids[char] for char in alphabet]
        self._final_ids = [
            ids[char + (model["end_of_word_suffix"] or "")] for char in alphabet
        ]
        self._normalizers = _normalizers(spec["normalizer"])
        self._find_words = regex.compile(_word_pattern(spec["pre_tokenizer"])).findall

        self.added_ids = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        added_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        self.split_at_added = regex.compile(f"({added_pattern})").split

        # Without a decoder, the tokenizers library joins the raw token strings with spaces.
        self.separator = b"" if decoder else b" "
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            n: bytes(map(char_to_byte.get, t)) if decoder else t.encode()
            for t, n in ids.items()
        }
        id_to_bytes |= {n: token.encode() for token, n in self.added_ids.items()}
        self.strings = [id_to_bytes.get(n) for n in range(max(id_to_bytes) + 1)]

    @property
    def drops_white_space(self) -> bool:
        """Whether whitespace only separates words, so text can safely be pre-split on it."""
        no_whitespace_in_added = all(
            token.split() == [token] for token in self.added_ids
        )
        return no_whitespace_in_added and self.words(" a\tb\n1 .\r\n, ") == [
            "a",
            "b",
            "1",
            ".",
            ",",
        ]

    def words(self, text: str) -> list[str]:
        """Normalize ``text`` and split it into words. It must not contain added tokens."""
        for normalize in self._normalizers:
            text = normalize(text)
        return self._find_words(text)

    def encode_word(self, word: str) -> list[int]:
        """Apply BPE merges to the word's bytes, by lowest rank and then leftmost, in O(n log n).

        The symbols form a doubly linked list, and a priority queue holds the candidate merges of
        adjacent symbols. An entry whose symbols changed after it was queued is stale and is skipped.
        """
        *inner_bytes, last_byte = word.encode()
        # The trailing sentinel acts as the neighbor of both ends and never merges.
        symbols = [
            *map(self._inner_ids.__getitem__, inner_bytes),
            self._final_ids[last_byte],
            _TOMBSTONE,
        ]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        get_rank = self._ranks.get
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        queue = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            successor = next_pos[pos]
            if get_rank((symbols[pos], symbols[successor])) != rank:
                continue
            symbols[pos] = merged = self._merged[rank]
            symbols[successor] = _TOMBSTONE
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], merged))) is not None:
                heappush(queue, (rank, left))
            if (rank := get_rank((merged, symbols[right]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _byte_level_alphabet() -> list[str]:
    extra_code_points = count(256)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def _normalizers(config: dict | None) -> list[Callable[[str], str]]:
    match config:
        case None:
            return []
        case {"type": "Sequence", "normalizers": steps}:
            return [normalizer for step in steps for normalizer in _normalizers(step)]
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return [partial(unicodedata.normalize, form)]
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return [partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))]
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it never produces a final sigma.
            return [lambda text: text.replace("Σ", "σ").lower()]
    raise ValueError(
        f"The tokenizer uses the normalizer {config['type']}, which is not supported."
    )


def _word_pattern(config: dict | None) -> str:
    match (config or {}).get("pretokenizers", [config]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("The tokenizer uses a pre-tokenizer that is not supported.")


def _require_supported(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"The tokenizer uses {feature}, which is not supported.")
