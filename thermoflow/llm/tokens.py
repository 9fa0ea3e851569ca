"""Token ids of whole texts, by a public tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEM_BYTES_KEPT = 1 << 24
_CHARS_AT_ONCE = 1 << 23
_WORDS_AT_ONCE = 1 << 18
#: So many distinct words of letters make one text for the tokenizer.
_WORDS_TOGETHER = 100
#: ASCII punctuation without the apostrophe, which tokenizers may join with letters.
_ENDINGS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
#: Any letter but the one whose lower case ends with a mark.
_LETTER_LAST = r"[^\PLİ]$"


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file; tasks that follow each other in one process share what it remembers."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts by their distinct words, each split into a stem and the punctuation after it.

    Right for tokenizers that drop white space, never join characters across it, and split letters from
    the punctuation after them: the ids of a text are then those of its parts in turn. The ids of
    stems are remembered; the memory is bounded and starts anew when full. New stems of letters alone are
    encoded together, with full stops between them, as the tokenizer has much to do for each text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        normalizer = self._tokenizer.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        stop = self._tokenizer.encode(".", add_special_tokens=False).ids
        self._stop = stop[0] if len(stop) == 1 else None
        self._forget()

    def _forget(self) -> None:
        """Start the memory anew: stems, their ids one after another, and how many each has."""
        self._stems, self._values, self._sizes = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
        """For each whole text its ids, then `end`, as unsigned 32-bit numbers."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            limit = (sizes[at - 1] if at else 0) + _CHARS_AT_ONCE
            after = max(at + 1, int(np.searchsorted(sizes, limit)))
            yield from self._encoded(texts[at:after], end)
            at = after

    def _encoded(self, texts: pa.Array, end: int) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
        after = np.cumsum(pc.list_value_length(split).to_numpy())
        distinct = split.flatten().dictionary_encode()
        del split
        words = distinct.indices.to_numpy()
        parts = pa.chunked_array(self._parts(distinct.dictionary)).dictionary_encode().combine_chunks()
        of_word = self._places(parts.dictionary)[parts.indices.to_numpy().reshape(2, -1).T.reshape(-1)]
        table, size = _joined(self._values, self._sizes, of_word)
        size = size.reshape(-1, 2).sum(axis=1, dtype=np.int32)
        del distinct, parts, of_word
        doc = begin = 0
        while doc < len(after):
            stop = max(doc + 1, int(np.searchsorted(after, begin + _WORDS_AT_ONCE)))
            found, each = _joined(table, size, words[begin:after[stop - 1]])
            at = 0
            for last in np.concatenate(([0], np.cumsum(each)))[after[doc:stop] - begin]:
                yield np.append(found[at:last], np.uint32(end))
                at = last
            doc, begin = stop, after[stop - 1]

    def _parts(self, distinct: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each word up to its last letter and the punctuation after it; other words whole.

        Tokenizers compose or take apart characters first, which can leave a mark at the end.
        """
        stem = pc.ascii_rtrim(distinct, _ENDINGS)
        foreign = pc.invert(pc.string_is_ascii(stem))
        composed = pc.replace_with_mask(stem, foreign, pc.utf8_normalize(stem.filter(foreign), "NFC"))
        special = reduce(pc.or_, (pc.match_substring(distinct, s) for s in self._special), pa.array(np.zeros(len(distinct), bool)))
        splits = pc.and_not(pc.match_substring_regex(composed, _LETTER_LAST), special)
        ending = pc.extract_regex(distinct, f"(?P<ending>[{re.escape(_ENDINGS)}]*)$").field("ending")
        stem = pc.if_else(splits, stem, distinct)
        if self._lowers:
            stem = pc.if_else(special, stem, pc.ascii_lower(stem))
        return stem, pc.if_else(splits, ending, "")

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where the memory holds each of these distinct parts, after adding the new ones."""
        parts = parts.cast(pa.string())
        if self._stems.nbytes + parts.nbytes > _STEM_BYTES_KEPT:
            self._forget()
        places = pc.fill_null(pc.index_in(parts, value_set=self._stems), -1).to_numpy(zero_copy_only=False).copy()
        new = places < 0
        letters = pc.match_substring_regex(parts, r"^\pL+$").to_numpy(zero_copy_only=False)
        for chosen, encode in ((new & letters, self._ids_of_letters), (new & ~letters, self._ids)):
            places[chosen] = len(self._stems) + np.arange(np.count_nonzero(chosen))
            added = parts.filter(pa.array(chosen))
            values, sizes = encode(added)
            self._stems = pa.concat_arrays([self._stems, added])
            self._values, self._sizes = np.concatenate((self._values, values)), np.concatenate((self._sizes, sizes))
        return places

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        ids = [np.array(code.ids, "<u4") for code in self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.concatenate([np.zeros(0, "<u4"), *ids]), np.fromiter(map(len, ids), np.int32, len(ids))

    def _ids_of_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As `_ids`, for words of letters alone."""
        bounds = pa.array(np.append(np.arange(0, len(words), _WORDS_TOGETHER), len(words)), pa.int32())
        together = pc.binary_join(pa.ListArray.from_arrays(bounds, words), " . ")
        values, _ = self._ids(pc.binary_join_element_wise(together, ".", " "))
        stops = np.flatnonzero(values == self._stop) if self._stop is not None else ()
        if len(stops) != len(words):  # the full stop has no id of its own
            return self._ids(words)
        return np.delete(values, stops), (np.diff(stops, prepend=-1) - 1).astype(np.int32)


def _joined(values: np.ndarray, size: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of `values`, which lie there one after another with sizes `size`, in the order of `index`; and their sizes."""
    each = size[index]
    shift = np.repeat(((np.cumsum(size) - size)[index] - (np.cumsum(each) - each)).astype(np.int32), each)
    return values[shift + np.arange(len(shift), dtype=np.int32)], each
