"""Byte-pair merge lists as the ``tokenizers`` library stores them.

:class:`MergeList` splits a text into tokens by its merges. For long stretches without a
boundary it works as a transducer: a token is emitted once no later text can change it,
so memory stays constant however long the stretch is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import regex
from tokenizers import Tokenizer


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def merge_results(merges: list[tuple[str, str]]) -> dict[tuple[str, str], int]:
    """Rank of each merge; the merges must build each token once, from tokens built before.

    Only then does applying the lowest rank first, wherever it occurs, give the same
    tokens as applying the rules in turn, on which the lookahead bound rests.
    """
    built = {left + right: rank for rank, (left, right) in enumerate(merges)}
    for rank, (left, right) in enumerate(merges):
        if built[left + right] != rank or built.get(left, -1) >= rank or built.get(right, -1) >= rank:
            raise ValueError(f"merge {rank} builds {left + right!r} again or from a later token")
    return {pair: rank for rank, pair in enumerate(merges)}


def sufficient_lookahead(merges: list[tuple[str, str]], word_end: str = "") -> int:
    """Characters after a token that can still change it.

    Walks the rules in order and keeps, for each token, how far past its end the text
    must be known to tell whether the token stands there after the rules so far. A rule
    ``left right`` takes ``left`` away only where ``right`` follows, so ``left`` needs
    the length of ``right`` and what ``right`` itself needs.
    """
    width = lambda token: len(token.removesuffix(word_end)) if word_end else len(token)
    start = 1 if word_end else 0  # whether a character ends the word shows one character later
    ahead: dict[str, int] = {}
    for left, right in merges:
        of_left, of_right = ahead.get(left, start), ahead.get(right, start)
        ahead[left + right] = max(of_right, of_left - width(right), start)
        ahead[left] = max(of_left, width(right) + of_right)
        if left != right:
            ahead[right] = max(of_right, of_left - width(right))
    return max(ahead.values(), default=start)


class MergeList:
    """Merges one pre-token, given in the vocabulary's characters, into token strings."""

    def __init__(self, merges: list[tuple[str, str]], word_end: str = "") -> None:
        self.ranks = merge_results(merges)
        self.word_end = word_end
        self.lookahead = sufficient_lookahead(merges, word_end)

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a list of symbols in place, lowest rank first and leftmost first."""
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            del ranks[at]
            symbols[at] += symbols.pop(at + 1)
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), none)
        return symbols

    def tokens(self, pre_token: str) -> Iterable[str]:
        """The tokens of one pre-token, each emitted as soon as it is stable."""
        if len(pre_token) <= self.lookahead:
            return self.merged([*pre_token[:-1], pre_token[-1] + self.word_end])
        return self.stream(pre_token[at : at + self.lookahead] for at in range(0, len(pre_token), self.lookahead))

    def stream(self, parts: Iterable[str]) -> Iterator[str]:
        """The tokens of a pre-token that arrives in parts; holds about three lookaheads of it at most."""
        waiting = ""
        for part in parts:
            if len(waiting) > 2 * self.lookahead:
                stable = len(waiting) - self.lookahead
                done = 0
                for token in self.merged(list(waiting)):
                    if done + len(token) > stable:
                        break
                    yield token
                    done += len(token)
                waiting = waiting[done:]
            waiting += part
        if waiting:
            yield from self.merged([*waiting[:-1], waiting[-1] + self.word_end])


@lru_cache(maxsize=4)
def read_tokenizer(path: str) -> tuple[Tokenizer, MergeList, dict]:
    """The library's tokenizer, its merge list, and the file's content, read once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return Tokenizer.from_file(path), MergeList(merges, model.get("end_of_word_suffix") or ""), content


class TextDecoder:
    """Turns a stream of token ids into text with constant memory.

    With a byte-level decoder, bytes of a character that tokens split wait until it is
    complete, and bytes that form no character become U+FFFD. Without a decoder, token
    strings are joined by blanks.
    """

    def __init__(self, path: str) -> None:
        import codecs

        _, _, content = read_tokenizer(path)
        kind = (content.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no decoder for {kind}")
        self.strings = {i: s for s, i in content["model"]["vocab"].items()}
        self.strings |= {t["id"]: t["content"] for t in content.get("added_tokens", [])}
        self.by_bytes = kind == "ByteLevel"
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self.started = False

    def feed(self, token_id: int) -> str:
        """The text that is certain after one more token."""
        string = self.strings[token_id]
        if self.by_bytes:
            codes = byte_of_symbol()
            return self.utf8.decode(bytes(codes[c] for c in string))
        blank, self.started = " " if self.started else "", True
        return blank + string

    def finish(self) -> str:
        """What an incomplete last character leaves; the decoder is then ready for another text."""
        self.started = False
        rest = self.utf8.decode(b"", final=True)
        self.utf8.reset()
        return rest


@lru_cache(maxsize=1)
def symbol_of_byte() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b if b in printable else next(other)) for b in range(256)]


@lru_cache(maxsize=1)
def byte_of_symbol() -> dict[str, int]:
    return {c: b for b, c in enumerate(symbol_of_byte())}


_OTHER_SPACE = re.compile(r"[^\S \n]")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def words(text: str) -> list[str]:
    """Cut a text where no pre-token reaches across; :func:`written` gives each part's text.

    Cuts lie before single blanks and single line breaks. Equal words at different places
    give equal strings, so what a word encodes to can be kept and looked up.
    """
    uneven = "  " in text or "\n\n" in text or "\n " in text or " \n" in text or _OTHER_SPACE.search(text)
    found = _BETWEEN_WORDS.split(text) if uneven else text.replace("\n", " \n").split(" ")
    found[0] = "\r" + found[0]
    return found


def written(word: str) -> str:
    """The part of the text that an element of :func:`words` stands for."""
    if word[:1] == "\r":
        return word[1:]
    return word if word[:1] == "\n" else " " + word


class Remembered(dict):
    """A mapping that computes what is asked for first and forgets everything at ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int = 300_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


#: How byte-level tokenizers split a text where the file gives no pattern of its own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts on whose characters all Unicode versions agree and which are in composed form.
_COMMON = re.compile(r"[\t\n\r -~\xa1-\u02ff]*")


class Encoder:
    """Encodes texts as the library does with ``add_special_tokens=False``, by the merge list."""

    def __init__(self, path: str) -> None:
        self.library, self.merge_list, content = read_tokenizer(path)
        self.normalizer, self.splitter = self.library.normalizer, self.library.pre_tokenizer
        self.vocabulary: dict[str, int] = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.split_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.find_common = self._common_splitter(content)
        self.symbols = str.maketrans(dict(enumerate(symbol_of_byte())))
        self.ids_of = Remembered(self._merged_ids, limit=400_000)

    @staticmethod
    def _common_splitter(content: dict) -> Callable[[str], list[str]] | None:
        """Normalises and splits a text of common characters, for the two kinds of files known here."""
        steps = [s["type"] for s in (content.get("normalizer") or {}).get("normalizers", [])]
        splits = content["pre_tokenizer"].get("pretokenizers", [content["pre_tokenizer"]])
        kinds = [s["type"] for s in splits]
        if not content.get("normalizer") and kinds == ["ByteLevel"] and splits[0]["use_regex"]:
            return regex.compile(BYTE_LEVEL_SPLIT).findall
        if steps == ["NFC", "Replace", "Lowercase"] and kinds == ["Split", "ByteLevel"] and splits[0]["invert"]:
            find = regex.compile(splits[0]["pattern"]["Regex"]).findall
            return lambda text: find(text.lower())
        return None

    @staticmethod
    def is_common(text: str) -> bool:
        """Whether all Unicode versions split the text alike and its characters are composed."""
        return _COMMON.fullmatch(text) is not None

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokens in the vocabulary's characters."""
        if self.find_common and self.is_common(text):
            return [p.encode().decode("latin-1").translate(self.symbols) for p in self.find_common(text)]
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [piece for piece, _ in self.splitter.pre_tokenize_str(text)]

    def _merged_ids(self, pre_token: str) -> tuple[int, ...]:
        return tuple([self.vocabulary[t] for t in self.merge_list.tokens(pre_token)])

    def ids(self, text: str) -> Iterable[int]:
        """Token ids, each as soon as it is stable; strings of special tokens give their id."""
        if self.split_special.search(text):
            return self._with_special(text)
        if len(text) < self.merge_list.lookahead:
            return [i for pre_token in self.pre_tokens(text) for i in self.ids_of[pre_token]]
        return (self.vocabulary[t] for pre_token in self.pre_tokens(text) for t in self.merge_list.tokens(pre_token))

    def _with_special(self, text: str) -> Iterator[int]:
        at = 0
        for match in self.split_special.finditer(text):
            yield from self.ids(text[at : match.start()])
            yield self.special[match[0]]
            at = match.end()
        yield from self.ids(text[at:])
