"""The N best ways to cut text into a SentencePiece vocabulary, and back to text.

All segmentations of a word form a lattice of pieces.  A forward Viterbi pass
gives the best score up to every position; a backward A* search from the end
of the word uses it as an exact estimate of what is left, so segmentations
come out best first and nothing else is expanded.  No piece reaches from one
word into the next, so a text's best segmentations combine those of its words.

Odd input: a null or empty text has no pieces; characters the vocabulary
lacks become byte pieces; repeated rows are encoded one by one.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, count, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.sources.tables import read_table

SPACE = "▁"

#: Segmentations returned per text.
N_BEST = 3

#: Words a worker learns before it forgets those not met since it last did so.
_MOST_WORDS = 75_000

#: Words whose n best segmentations a worker remembers.
_MOST_CHOICES = 30_000

#: Characters of new words scored together, and of the longest word scored that way.
_TOGETHER, _LONGEST = 1 << 15, 40

#: Characters of documents segmented at a time, which bounds a task's memory.
_SLICE_CHARS = 1 << 21

_SCHEMA = (
    "doc_id long, ids array<int>, score double, restored boolean,"
    " others array<struct<score:double,changes:array<struct<at:int,removed:int,ids:array<int>>>>>"
)


def _tree_bytes(text: str) -> bytes:
    """UTF-8 with a single byte, which UTF-8 never uses, for a white space mark."""
    return text.encode("utf-8", "surrogatepass").replace(SPACE.encode(), b"\xff")


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several stretches of an array, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class LearntWords:
    """Best ids, their score and the second best segmentation's loss of many words.

    They stand in arrays, since an object for each word and figure takes longer
    to find than the word's segmentation takes to compute.
    """

    def __init__(self) -> None:
        self.places: dict[str, int] = {}
        self.parts = [(np.zeros(0, "<i4"), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]

    def add(self, words: Sequence[str], ids: np.ndarray, sizes: np.ndarray, scores: np.ndarray, losses: np.ndarray) -> None:
        """Add new words; ``ids`` holds those of all words in order, ``sizes`` how many each has."""
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.parts.append((ids, sizes, scores, losses))

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and every word's first place among them, number of ids, score and loss."""
        if len(self.parts) > 1:
            self.parts = [tuple(map(np.concatenate, zip(*self.parts)))]
        ids, sizes, scores, losses = self.parts[0]
        return ids, np.cumsum(sizes) - sizes, sizes, scores, losses

    def find(self, words: Sequence[str]) -> np.ndarray:
        """The words' places in the columns."""
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def __getitem__(self, word: str) -> tuple[np.ndarray, float, float]:
        at = self.places[word]
        ids, starts, sizes, scores, losses = self.columns()
        return ids[starts[at] : starts[at] + sizes[at]], scores[at], losses[at]


class PieceLattice:
    """Piece lattices over one SentencePiece model.

    Models trained by byte-pair merges score a piece by the negative rank of
    its merge; ``ranked`` turns a rank r into the log-probability -log(1 + r) of
    Zipf's law, so that scores add up.  Unigram models need no change.
    """

    def __init__(self, model_file: str, ranked: bool = True) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.vocab_size()
        score = lambda i: -math.log1p(-self.model.get_score(i)) if ranked else self.model.get_score(i)
        self.pieces, self.bytes = {}, {}
        for i in range(size):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                self.pieces[piece] = (i, score(i))
        #: Every piece, and None for texts that only begin one.
        self.table = {p[:n]: None for p in self.pieces for n in range(1, len(p))} | self.pieces
        self.lowest = min(s for _, s in self.pieces.values()) - 10.0
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("pieces of this model span several words")
        # A word: white space marks and what follows them.  Line breaks and tabs
        # that no piece contains stand alone.
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.pieces))
        self.word = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        #: Words met lately, and those met before.
        self.known, self.earlier = LearntWords(), LearntWords()
        self.choices: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}
        self._grow_tree()

    def _grow_tree(self) -> None:
        """Arrays of a prefix tree over the pieces' bytes: where each byte leads, and the piece each node ends."""
        texts = {_tree_bytes(p): entry for p, entry in self.pieces.items()}
        inner = sorted({t[:n] for t in texts for n in range(len(t))}, key=len)
        # Node 0 leads nowhere, the root is node 1, and nodes that only end a piece come last.
        nodes = {t: k for k, t in enumerate(dict.fromkeys(inner + list(texts)), 1)}
        self.next_nodes = np.zeros((len(inner) + 1, 256), np.min_scalar_type(len(nodes)))
        for text, node in nodes.items():
            if text:
                self.next_nodes[nodes[text[:-1]], text[-1]] = node
        self.node_ids = np.full(len(nodes) + 1, -1, np.int32)
        self.node_scores = np.full(len(nodes) + 1, -np.inf)
        for text, (piece, score) in texts.items():
            self.node_ids[nodes[text]], self.node_scores[nodes[text]] = piece, score
        self.longest_piece = max(map(len, texts))
        #: What each piece adds to a text, and whether the model puts a space before it.
        contents = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
        contents |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.model.unk_id(): "\N{REPLACEMENT CHARACTER}".encode()}
        parts = [contents.get(i, b"") for i in range(self.model.vocab_size())]
        self.contents = np.frombuffer(b"".join(parts), np.uint8)
        self.content_sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.content_starts = np.cumsum(self.content_sizes) - self.content_sizes
        self.space_first = self.model.normalize("a").startswith(SPACE)

    def _fallback(self, char: str) -> tuple[int, ...]:
        found = tuple(self.bytes.get(b, -1) for b in char.encode("utf-8", "surrogatepass"))
        return (self.model.unk_id(),) if -1 in found else found

    def _lattice(self, word: str) -> tuple[list[float], list[list]]:
        """Best score up to every position, and the pieces (start, score, ids) that end there."""
        table, nothing = self.table, ()
        size = len(word)
        forward = [-math.inf] * (size + 1)
        forward[0] = 0.0
        into: list[list] = [[] for _ in range(size + 1)]
        for i in range(size):
            so_far = forward[i]
            for j in range(i + 1, size + 1):
                entry = table.get(word[i:j], nothing)
                if entry:
                    piece, score = entry
                    into[j].append((i, score, (piece,)))
                    if so_far + score > forward[j]:
                        forward[j] = so_far + score
                elif entry is nothing:
                    break
            if word[i] not in self.pieces:
                ids = self._fallback(word[i])
                score = self.lowest * len(ids)
                into[i + 1].append((i, score, ids))
                forward[i + 1] = max(forward[i + 1], so_far + score)
        return forward, into

    def best(self, word: str, n: int = N_BEST) -> tuple[list[tuple[float, tuple[int, ...]]], float]:
        """The ``n`` best segmentations (score, ids) of a word, and the score of the next one.

        The estimates are exact, so the first open path tells the next score
        before it is followed.
        """
        forward, into = self._lattice(word)
        push, pop, turn = heapq.heappush, heapq.heappop, count()
        found = []
        # (estimate, order of arrival, position, pieces behind it, their score)
        paths = [(-forward[-1], next(turn), len(word), None, 0.0)]
        while paths and len(found) < n:
            _, _, at, pieces, behind = pop(paths)
            while at:  # follow the best piece at once, keep the others for later
                first, *rest = sorted(
                    [(-(forward[i] + s + behind), next(turn), i, (p, pieces), s + behind) for i, s, p in into[at]]
                )
                for path in rest:
                    push(paths, path)
                _, _, at, pieces, behind = first
            ids: list[int] = []
            while pieces:
                piece, pieces = pieces
                ids += piece
            found.append((behind, tuple(ids)))
        return found, -paths[0][0] if paths else -math.inf

    def ranked(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, remembered for the texts to come."""
        if (word, n) not in self.choices:
            if len(self.choices) >= _MOST_CHOICES:
                self.choices = {}
            self.choices[word, n] = self.best(word, n)[0]
        return self.choices[word, n]

    def _remember(self, words: list[str]) -> None:
        """Best ids, their score, and the second best segmentation's loss, for many words at once.

        The forward pass runs over all words side by side.  Going back along the
        best path, the best piece not taken at any point tells the loss, just as
        the first open path of the search does.
        """
        texts = _tree_bytes("\0".join(words)).split(b"\0")
        size, n = max(map(len, texts)), len(words)
        signs = np.zeros((size + self.longest_piece, n), np.uint8)  # one column per word
        signs[:size] = np.array(texts, f"S{size}").view(np.uint8).reshape(n, size).T
        signs = signs.ravel()
        scores, ends = [], []  # for every length, of the pieces starting at each place
        start, node = np.arange(size * n), np.ones(size * n, np.uint8)
        while len(start):
            node = self.next_nodes[node, signs[start + len(ends) * n]]
            found = np.flatnonzero(node)
            start, node = start[found], node[found]
            ends.append(np.zeros(size * n, node.dtype))
            ends[-1][start] = node
            scores.append(self.node_scores[ends[-1]].reshape(size, n))
            longer = np.flatnonzero(node < len(self.next_nodes))
            start, node = start[longer], node[longer]
        forward = np.full((size + 1, n), -np.inf)
        second, taken = forward.copy(), np.zeros((size + 1, n), np.int64)
        forward[0] = 0
        for end in range(1, size + 1):
            best, next_best = forward[end], second[end]
            for k in range(min(len(scores), end), 0, -1):
                way = forward[end - k] + scores[k - 1][end - k]
                taken[end][way > best] = k
                np.maximum(next_best, np.minimum(way, best), out=next_best)
                np.maximum(best, way, out=best)
        every, at = np.arange(n), np.fromiter(map(len, texts), np.int64, n)
        total, loss = forward[at, every], np.full(n, np.inf)
        nodes = np.concatenate(ends)
        path, steps = np.zeros((n, size), "<i4"), np.zeros(n, np.int64)
        rows = np.flatnonzero(total > -np.inf)
        while len(rows):
            end = at[rows]
            loss[rows] = np.minimum(loss[rows], forward[end, rows] - second[end, rows])
            length = taken[end, rows]
            steps[rows] += 1
            path[rows, size - steps[rows]] = self.node_ids[nodes[((length - 1) * size + end - length) * n + rows]]
            at[rows] = end - length
            rows = rows[at[rows] > 0]
        used = path[np.arange(size) >= size - steps[:, None]]
        if len(lacking := np.flatnonzero(total == -np.inf)):  # characters without a piece
            for k in lacking.tolist():
                self._remember_slowly(words[k])
            whole = np.flatnonzero(total > -np.inf)
            words, steps, total, loss = [words[k] for k in whole.tolist()], steps[whole], total[whole], loss[whole]
        self.known.add(words, used, steps, total, loss)

    def _remember_slowly(self, word: str) -> None:
        ((score, ids),), second = self.best(word, 1)
        self.known.add([word], np.array(ids, "<i4"), np.array([len(ids)]), np.array([score]), np.array([score - second]))

    def learn(self, words: set[str]) -> None:
        """Remember the best segmentation of every word."""
        if len(self.known.places) > _MOST_WORDS:
            self.known, self.earlier = LearntWords(), self.known
        new = words.difference(self.known.places)
        if again := list(new.intersection(self.earlier.places)):
            at = self.earlier.find(again)
            ids, starts, sizes, scores, losses = self.earlier.columns()
            self.known.add(again, ids[_stretches(starts[at], sizes[at])], sizes[at], scores[at], losses[at])
            new.difference_update(again)
        slow = {w for w in new if len(w) > _LONGEST or "\0" in w}
        for word in slow:
            self._remember_slowly(word)
        ordered = sorted(new - slow, key=len)
        while ordered:
            n = max(1, _TOGETHER // len(ordered[-1]))
            self._remember(ordered[-n:])
            del ordered[-n:]

    def words(self, text: str) -> list[str]:
        """The text's words after the model's normalization, white space marks included."""
        return self.word.findall(self.model.normalize(text)) if text else []

    def encode(self, words: list[str], n: int = N_BEST) -> tuple[np.ndarray, float, list[dict]]:
        """``encode_together`` for one text."""
        return next(self.encode_together([words], n))

    def encode_together(
        self, texts: list[list[str]], n: int = N_BEST
    ) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
        """For the words of every text: best ids and score, and the next best segmentations as changes to them.

        Every different word is looked up once; the texts refer to it by number.
        """
        numbered = pa.array(list(chain.from_iterable(texts)), pa.large_string()).dictionary_encode()
        listed, numbers = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), numbered.indices.to_numpy()
        self.learn(set(listed))
        pieces, starts, sizes, scores, losses = self.known.columns()
        places = self.known.find(listed)[numbers]
        done = 0
        for words in texts:
            mine = places[done : done + len(words)]
            done += len(words)
            counts, total = sizes[mine], float(scores[mine].sum())
            begins = np.cumsum(counts) - counts
            yield pieces[_stretches(starts[mine], counts)], total, self._others(words, total, losses[mine], begins, n)

    def _others(self, words: list[str], total: float, left: np.ndarray, begins: np.ndarray, n: int) -> list[dict]:
        """The next best segmentations of a text, whose words lose ``left`` and begin at ``begins``.

        Only the n - 1 words that lose least can differ in the n best.
        """
        close: list[int] = []
        while len(left) and len(close) < n - 1 and left[least := int(left.argmin())] < math.inf:
            close.append(least)
            left[least] = math.inf
        close.sort()
        places = begins[np.array(close, np.int64)].tolist()
        choices = [self.ranked(words[k], n) for k in close]
        lost = [[c[0][0] - score for score, _ in c] for c in choices]
        picks = sorted((sum(x[i] for x, i in zip(lost, p)), p) for p in product(*(range(len(c)) for c in choices)))
        others = []
        for loss, pick in picks[1:n]:
            changes = [
                {"at": at, "removed": len(c[0][1]), "ids": list(c[i][1])} for at, c, i in zip(places, choices, pick) if i
            ]
            others.append({"score": total - loss, "changes": changes})
        return others

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation; byte pieces that form no character are replaced."""
        places = _stretches(self.content_starts[ids], self.content_sizes[ids])
        text = self.contents[places].tobytes().decode("utf-8", "replace")
        return text[1:] if self.space_first else text


def changed(ids: list[int], changes: list[dict]) -> list[int]:
    """``ids`` with the changes of another segmentation applied."""
    out = list(ids)
    for c in sorted(changes, key=lambda c: -c["at"]):
        out[c["at"] : c["at"] + c["removed"]] = c["ids"]
    return out


_lattices: dict[str, PieceLattice] = {}


def piece_lattice(model_file: str) -> PieceLattice:
    """This process's lattice for a model file, with all words it has seen in earlier tasks."""
    if model_file not in _lattices:
        _lattices[model_file] = PieceLattice(model_file)
    return _lattices[model_file]


def segmented(documents: DataFrame, model_file: str, n: int = N_BEST) -> DataFrame:
    """(doc_id, ids, score, restored, others) of every document.

    ``ids`` is the best segmentation, ``others`` hold the next best as changes to
    it, and ``restored`` tells whether decoding ``ids`` gives the text back.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(model_file)
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            part = batch["text"].str.len().cumsum() // _SLICE_CHARS
            for _, docs in batch.groupby(part):
                words = [lattice.words(t) for t in docs["text"]]
                rows = []
                for doc_id, text, found in zip(docs["doc_id"], docs["text"], lattice.encode_together(words, n)):
                    ids, score, others = found
                    rows.append((doc_id, ids, score, lattice.decode(ids) == text, others))
                yield pd.DataFrame(rows, columns=["doc_id", "ids", "score", "restored", "others"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(encode, _SCHEMA)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The best segmentations of every document.

    ``tokenizer_dir`` holds ``piece_bpe_32k.model``; default: environment variable TOKENIZER_DIR.
    """
    return segmented(read_table(spark, data_dir, "documents"), default_model(tokenizer_dir))


def default_model(tokenizer_dir: str | None = None) -> str:
    """Path of the piece model in ``tokenizer_dir`` or the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
