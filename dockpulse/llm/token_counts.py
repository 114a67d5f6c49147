"""Token counts of texts, as a byte-level BPE tokenizer file gives them.

Most words of a text are one token.  Which vocabulary strings encode alone as
one token is settled beforehand, by encoding each of them.  A pre-token among
these counts one without being merged; only the rest goes through the merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockpulse.llm.chunked_bpe import SPLIT_PATTERN

# Distinct words a task remembers before it starts afresh, and how long they may be; bounds its memory.
REMEMBERED_WORDS = 500_000
REMEMBERED_CHARS = 64

# Unicode's white space.  A step from another character to white space always
# ends a pre-token, so a word with the space before it can be counted alone.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# Latin, Cyrillic, common punctuation and Han: no Unicode version reads these
# characters differently.  Words with others are left to the tokenizer.
_SETTLED = re.compile(r"[\x00-\u024f\u0400-\u04ff\u2010-\u2027\u20ac\u3001\u3002\u4e00-\u9fa5]*")


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """The vocabulary strings that encode alone as one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    strings = [tokenizer.decode([number], skip_special_tokens=False) for number in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(string for number, (string, found) in enumerate(zip(strings, encoded)) if found.ids == [number])


class _WordCounts(dict):
    """Maps a word, with the white space before it, to its number of tokens."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = whole
        self.split = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.added = [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]

    def merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        if not _SETTLED.fullmatch(word) or any(token in word for token in self.added):
            count = self.merged(word)
        else:
            count = sum(1 if part in self.whole else self.merged(part) for part in self.split.findall(word))
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=1)
def _word_counts(tokenizer_json: str, whole: frozenset[str]) -> _WordCounts:
    return _WordCounts(tokenizer_json, whole)


def token_counter(tokenizer_json: str) -> Callable[[Column], Column]:
    """A column function from text to its number of tokens.

    ``tokenizer_json`` is the content of a tokenizer file that splits texts as
    ``SPLIT_PATTERN`` says and normalises nothing; any other is refused.  No
    begin or end token is counted.  A special token's string inside a text is
    that one token.  A null or empty text has no tokens.
    """
    settings = json.loads(tokenizer_json)
    splits = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or splits.get("type") != "ByteLevel" or splits["add_prefix_space"] or not splits["use_regex"]:
        raise ValueError("the tokenizer file does not describe a plain byte-level tokenizer")
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] or _WORD.fullmatch(token["content"]) is None
           for token in settings["added_tokens"]):
        raise ValueError("added tokens may not hold or take in white space")
    settings["truncation"] = settings["padding"] = None
    tokenizer_json = json.dumps(settings)
    whole = whole_tokens(tokenizer_json)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = _word_counts(tokenizer_json, whole)
        for texts in batches:
            yield pa.array([sum(counts[word[0]] for word in _WORD.finditer(text.as_py() or "")) for text in texts], pa.int64())

    return count
