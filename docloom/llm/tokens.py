"""Fast exact token ids from a ``tokenizers`` vocabulary file.

A byte-level BPE vocabulary encodes each pre-token (a word with its leading
space, a number, a run of signs) on its own. Texts repeat their words, so each
distinct pre-token goes through the tokenizer once and its ids are kept. Texts
with characters that Python's ``re`` classifies in another way than the
tokenizer does, or with a possible special token, are encoded whole.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
import sys
import types
import zlib

import numpy as np

#: How byte-level vocabularies cut a text; equal to their own rule on the characters that `_PLAIN` lets pass.
_PRETOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Latin text without control separators, superscript digits and fractions.
_PLAIN = re.compile("[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]*")
#: White space after a space, or a space at the end.
_WIDE_SPACE = re.compile(r" (?:\s|$)")
#: Pre-tokens kept per worker process; about 170 MB.
_KNOWN_LIMIT = 900_000


def read_vocabulary(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a vocabulary: a file, or ``name`` in a folder (TOKENIZER_DIR by default)."""
    path = path or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, name) if os.path.isdir(path) else path, encoding="utf-8") as f:
        return f.read()


def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of a vocabulary, shared by all tasks of a worker process.

    Task code arrives pickled by value, with module globals of its own, so what
    outlives a task hangs on a module of the process.
    """
    kept = vars(sys.modules.setdefault("_docloom_encoders", types.ModuleType("_docloom_encoders")))
    name = f"of_{zlib.crc32(vocabulary.encode())}_{len(vocabulary)}"
    if name not in kept:
        kept[name] = TextEncoder(vocabulary)
    return kept[name]


class TextEncoder:
    """Texts to ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        rules = json.loads(vocabulary)
        cut = rules.get("pre_tokenizer") or {}
        self._by_word = (
            cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True)
            and not cut.get("add_prefix_space")
            and not rules.get("normalizer")
            and all(t["content"].startswith("<|") for t in rules.get("added_tokens", []))
        )
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._has_space = np.zeros(self._tokenizer.get_vocab_size() + 1, bool)
        self._has_space[[i for token, i in self._tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        # ids of known pre-tokens: those after a space, kept without it, and others
        self._known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _after_space(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space before each, encoded together: a token with a space starts a word."""
        out = []
        for at in range(0, len(words), 1000):
            own = words[at : at + 1000]
            packed = self._whole([" " + " ".join(own)])[0]
            starts = np.flatnonzero(self._has_space[np.frombuffer(packed, "<u4")])
            if len(starts) != len(own):
                out += self._whole([" " + w for w in own])
                continue
            bounds = [*(4 * starts).tolist(), len(packed)]
            out += [packed[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        collecting = gc.isenabled()
        gc.disable()  # no cycles arise here, and the collector would walk the long lists of words again and again
        try:
            return self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        spaced, bare = self._known
        for known in self._known:
            if len(known) > _KNOWN_LIMIT:  # the latest go: frequent words came early
                for _ in range(_KNOWN_LIMIT // 2):
                    known.popitem()
        out: list = [b""] * len(texts)
        open_texts, starts, unknown = [], {}, {}
        for k, text in enumerate(texts):
            if not text:
                continue
            if not self._by_word or "<|" in text or not _PLAIN.fullmatch(text):
                out[k] = self._whole([text])[0]
                continue
            # a space before anything but white space starts a pre-token, so most are found by splitting
            parts = text.split(" ") if not _WIDE_SPACE.search(text) else [text]
            ids = list(map(spaced.get, parts))
            starts[parts[0]] = ids[0] = b""
            missing = [at for at, own in enumerate(ids) if own is None]
            for at in missing:
                unknown[parts[at]] = b""
            open_texts.append((k, parts, ids, missing))

        cut = {part: _PRETOKEN.findall(" " + part) for part in unknown}
        first = {part: _PRETOKEN.findall(part) for part in starts}
        new_spaced, new_bare = set(), set()
        for words in (*cut.values(), *first.values()):
            for w in words:
                if w[0] == " " and len(w) > 1:
                    new_spaced.add(w[1:])
                else:
                    new_bare.add(w)
        new_spaced, new_bare = list(new_spaced.difference(spaced)), list(new_bare.difference(bare))
        spaced.update(zip(new_spaced, self._after_space(new_spaced), strict=True))
        bare.update(zip(new_bare, self._whole(new_bare), strict=True))

        ids_of = lambda words: b"".join([spaced[w[1:]] if w[0] == " " and len(w) > 1 else bare[w] for w in words])
        for part, words in cut.items():
            unknown[part] = ids_of(words)
            if len(words) > 1 and len(part) <= 8:  # short words with a sign are likely to come again
                spaced[part] = unknown[part]
        for k, parts, ids, missing in open_texts:
            ids[0] = ids_of(first[parts[0]])
            for at in missing:
                ids[at] = unknown[parts[at]]
            out[k] = b"".join(ids)
        return out
