"""Tokenize texts with a byte-level BPE file of the ``tokenizers`` library.

A byte-level BPE never merges across its pre-token borders, and those always fall
before a single space or around white space. Texts are therefore cut into such
pieces, each distinct piece is tokenized once per worker, and a document's ids are
the joined ids of its pieces: equal to tokenizing the whole text, at a fraction of
the time. Letters never merge with a mark or digit after them either, so a new piece
such as " end." takes the ids of " end" and of ".".
"""

from __future__ import annotations

import os
import re

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Texts for which cutting at single spaces and line feeds gives other pieces.
#: Plain searches for each are many times faster than one regular expression.
_UNEVEN = ["  ", " \n", "\n ", "\n\n",
           *"\0\t\r\v\f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]
#: A space and letters, up to the piece's end or an ASCII mark or digit.
_WORD = re.compile(" [A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02c1\u0400-\u0481\u048a-\u052f]++(?=[!-@\\[-`{-~]|\\Z)")
#: Pieces a worker remembers before it starts afresh (about 200 bytes each).
CACHED_PIECES = 900_000
_BATCH = 128

_tokenizers: dict = {}


def _load(path: str):
    """The file's tokenizer, a plainer one with its model that cuts only before spaces,
    a mask of the ids that begin with a space, and the ids of known pieces."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import numpy as np
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        tok = Tokenizer.from_file(path)
        tok.encode_special_tokens = True  # their strings inside a text are ordinary text
        tok.model._resize_cache(0)  # every piece comes once, so the library's own cache only costs time
        words = Tokenizer(tok.model)
        words.normalizer = normalizers.ByteLevel()
        words.pre_tokenizer = pre_tokenizers.Split("\u0120", "merged_with_next")  # a space in byte-level form
        vocab = tok.get_vocab()
        spaced = np.zeros(1 + max(vocab.values()), bool)
        spaced[[i for token, i in vocab.items() if token[0] == "\u0120"]] = True
        _tokenizers[path] = (tok, words, spaced, {})
    return _tokenizers[path]


def _pieces(text: str) -> list[str]:
    if any(map(text.__contains__, _UNEVEN)):
        return _PIECES.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def _encode_words(words: list[str], tok, spaced) -> list[bytes]:
    """Ids of words that each are a space and letters: a new one begins at each space."""
    import numpy as np

    groups = ["".join(words[i:i + _BATCH]) for i in range(0, len(words), _BATCH)]
    ids = np.array([i for e in tok.encode_batch_fast(groups, add_special_tokens=False) for i in e.ids], dtype="<u4")
    raw, borders = ids.tobytes(), [*(4 * np.flatnonzero(spaced[ids])).tolist(), 4 * len(ids)]
    return [raw[a:b] for a, b in zip(borders, borders[1:])]


def encode_texts(texts: list[str | None], path: str) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
    import numpy as np

    tok, word_tok, spaced, known = _load(path)
    pieces = [_pieces(t) if t else [] for t in texts]
    new = set().union(*pieces)
    if len(known) + len(new) > CACHED_PIECES:
        known.clear()
    missing = list(new.difference(known))
    ends = [m.end() if (m := _WORD.match(p)) else 0 for p in missing]
    heads, tails = [p[:e] for p, e in zip(missing, ends)], [p[e:] for p, e in zip(missing, ends)]
    words = list(set(filter(None, heads)).difference(known))
    known.update(zip(words, _encode_words(words, word_tok, spaced), strict=True))
    rest = list(set(tails).difference(known))
    for p, e in zip(rest, tok.encode_batch_fast(rest, add_special_tokens=False)):
        known[p] = np.array(e.ids, dtype="<u4").tobytes()
    for p, head, tail in zip(missing, heads, tails):
        if head and tail:
            known[p] = known[head] + known[tail]
    return [b"".join(map(known.__getitem__, p)) for p in pieces]
