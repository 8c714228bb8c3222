"""Scores texts with a language model of word sequences and of spelling.

A text is its words in lower case and an end.  Each word's probability mixes how
often it follows the two words before it, the one before it, and any, with that
of its spelling.  Sequences of up to three words are counted over all training
texts; the counts are spread over the cluster by the sequences' hashes, and texts
fetch what they need.  A training text doesn't count for its own score, so words
in a senseless order score low there too.

For the spelling, a word is written in bytes, and
each byte in bits by a Huffman code that depends on the byte before, so about
three bits do for one.  Five predictors tell each bit from counts over the
corpus, kept by context: the byte before; the last four bytes; the word so far;
and the last three bytes and the word so far, each with the last very frequent
word before, which tells language and syntax.  Their log-odds are added with weights that a gate
chooses by how much each context was seen; the weights are learned online, batch
by batch, and the mix is refined by a table of how often such mixes came true.

No context of the spelling reaches past a word but for that frequent word.  So
they are counted from the corpus's distinct pairs of both.  The most frequent
pairs are spelled once for all tasks, and each task spells any other pair once.  Words that begin alike after the same frequent word share all
contexts up to there, so each beginning is looked up once for all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import _BYTE_VALUE, _PLACE, _inverse_powers, _powers, Scratch, batches, mix64, word_hashes

SLOT_BITS = 22  # slots in each predictor's table
BLOCK = 1 << 15  # slots that are summed together
PIECE = 1 << 16  # bytes that teach gates together; a longer word counts as several
SPAN = 1 << 20  # bytes of words whose beginnings are compared
BEGINNINGS = 1 << 15  # beginnings that are looked up together
TOGETHER = 1_000  # texts that are counted together
HASHED = 4  # predictors with hashed contexts
MARKERS = 24  # very frequent words that serve as context
MOST_WORDS = 500_000  # distinct words that a task remembers at a time
MOST_PAIRS = 2_000_000  # pairs of word and marker that are spelled once for all tasks; 12 bytes each
GATE_DOCS = 400  # texts that teach gates of their own, which are then averaged
KEPT_PIECES = 32  # pieces of a group's texts whose predictions are looked up once, not in every turn
GROUP_BYTES = 4 << 20  # of texts that fetch their counts together
SHARE_BYTES = 16 << 20  # of texts whose sequences' counts make up one share of all counts
LEAST_PARTS = 256  # groups and shares, so that small tables are spread too
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)  # stand for a text's edges
LEVELS = 48  # powers of two that tell how often a sequence was seen
RECENT = 4  # words before that tell how well known the text's sequences are
PAIRS = "word binary, marker int, n long, m long"


def huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes for each byte after each byte: where a pair's code starts, its length, and the decisions' nodes and bits."""
    first, length = np.zeros(65536, np.int64), np.zeros(65536, np.int64)
    nodes: list[int] = []
    bits: list[int] = []
    for before in range(256):
        own = counts[before * 256:(before + 1) * 256]
        own = own + own.sum() / 4096 + 1  # keeps the longest codes short
        queue = [(float(n), i) for i, n in enumerate(own)]
        heapq.heapify(queue)
        parent: dict[int, tuple[int, int]] = {}
        for node in range(256, 511):
            (n, a), (m, b) = heapq.heappop(queue), heapq.heappop(queue)
            parent[a], parent[b] = (node, 0), (node, 1)
            heapq.heappush(queue, (n + m, node))
        for byte in range(256):
            at, code = byte, []
            while at in parent:
                at, bit = parent[at]
                code.append((before * 255 + at - 256, bit))
            first[before * 256 + byte], length[before * 256 + byte] = len(nodes), len(code)
            for node, bit in reversed(code):
                nodes.append(node)
                bits.append(bit)
    return first, length, np.array(nodes, np.int64), np.array(bits, np.int64)


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each word in them, and where texts begin.

    A text's end counts as a word: it is empty, and number 0.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()).fill_null("")))
    flat, text = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(filled).dictionary_encode()
    size = np.bincount(text.filter(filled).to_numpy(), minlength=len(texts))
    words = pa.concat_arrays([pa.array([b""], pa.binary()), coded.dictionary.view(pa.binary())])
    return words, np.insert(coded.indices.to_numpy().astype(np.int64) + 1, np.cumsum(size), 0), np.cumsum(size + 1) - size - 1


def spellings(words: pa.Array) -> list[bytes]:
    """The same as ``to_pylist``, but many times faster."""
    return words.to_numpy(zero_copy_only=False).tolist()


def marker_numbers(words: pa.Array, markers: dict[bytes, int]) -> np.ndarray:
    """Each word's number as a marker; 0 if it is none."""
    at = pc.index_in(words, pa.array(list(markers), pa.binary())).fill_null(-1).to_numpy()
    return np.array([*markers.values(), 0], np.int64)[at]


def last_markers(ids: np.ndarray, markers: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each word, the number of the last marker before it in its text; 0 if there was none.

    ``ids`` are the words of texts that ``begin`` at these places, and
    ``markers`` tells each id's number or 0.
    """
    found = markers[ids]
    at = np.maximum.accumulate(np.where(found > 0, np.arange(1, len(ids) + 1), 0))
    last = np.concatenate(([0], at[:-1]))
    return np.where(last > np.repeat(begin, np.diff(begin, append=len(ids))), found[last - 1], 0)


class Vocabulary(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def in_order(values: np.ndarray) -> np.ndarray:
    """The places of unsigned 64-bit ``values`` by rising value; equal ones keep their order.

    Sorting numbers that hold a value's high bits and its place is several
    times faster than sorting places.  If the low bits matter, places are sorted.
    """
    bits, low = int(values.max(initial=1)).bit_length(), len(values).bit_length()
    places = np.uint64((1 << low) - 1)
    order = (np.sort(values << np.uint64(64 - bits) & ~places | np.arange(len(values), dtype=np.uint64)) & places).view(np.int64)
    if bits + low > 64:
        found = values[order]
        if (found[1:] < found[:-1]).any():
            return np.argsort(values, kind="stable")
    return order


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    out = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=out[1:])
    return out


def spelled(words: list[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``words`` with about ``most`` bytes, which are spelled together; a word longer than a piece is alone."""
    at = size = 0
    for i, word in enumerate(words):
        if len(word) > PIECE:
            if at < i:
                yield at, i
            yield i, i + 1
            at, size = i + 1, 0
            continue
        size += len(word) + 2
        if size >= most:
            yield at, i + 1
            at, size = i + 1, 0
    if at < len(words):
        yield at, len(words)


class Spelling(NamedTuple):
    """The bytes of some words in a row, each word with an end."""

    data: np.ndarray  # four bytes, of which the last is a space, and then the words'
    word: np.ndarray  # the number of each byte's word
    start: np.ndarray  # where each byte's word starts
    total: np.ndarray  # sums that give the hash of any run of bytes
    around: np.ndarray  # stands for the marker before each byte's word


def spell(words: list[bytes], marker: np.ndarray) -> Spelling:
    spelling = [w + b" " if w else b"\n " for w in words]
    data = np.frombuffer(b"\0\0\0 " + b"".join(spelling), np.uint8)
    n = len(data) - 4
    size = np.fromiter(map(len, spelling), np.int64, len(words))
    _inverse_powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data[4:]] * _powers["forward"][:n], out=total[1:])
    around = (marker.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return Spelling(data, np.repeat(np.arange(len(words)), size), np.repeat(np.cumsum(size) - size, size), total, np.repeat(around, size))


def beginnings(text: Spelling) -> tuple[np.ndarray, np.ndarray]:
    """A place for each distinct beginning of a word after a marker, and the number of the beginning that ends at each byte."""
    upto = (text.total[1:] - text.total[text.start]) * _powers["inverse"][text.start] + text.around
    order = in_order(upto)
    new = np.flatnonzero(changes(upto[order]))
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    number = np.cumsum(first) - 1
    number[order] = np.repeat(number[order[new]], np.diff(new, append=len(order)))
    return np.flatnonzero(first), number


def decisions(text: Spelling, places: np.ndarray, code: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bits of the bytes at some places: number of the place, node, bit, and the slots of the hashed predictors."""
    first, length, nodes, bits = code
    pair = text.data[places + 3].astype(np.int64) << 8 | text.data[places + 4]
    count = length[pair]
    byte = np.repeat(np.arange(len(places)), count)
    at = np.arange(len(byte)) + (first[pair] - np.cumsum(count) + count)[byte]

    start, around = text.start[places], text.around[places]
    prefix = (text.total[places] - text.total[start]) * _powers["inverse"][start]
    four = np.ndarray(len(text.data) - 3, ">u4", text.data, strides=(1,))[places].astype(np.uint64)
    last = four & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint64)[np.minimum(places - start, 4)]
    three = mix64((last & np.uint64(0xFFFFFF)) + np.uint64(1))
    contexts = (mix64(three + around), mix64(last + np.uint64(2)), mix64(prefix), mix64(prefix + around))
    node = nodes[at]
    spread = (node.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    slots = np.empty((HASHED, len(byte)), np.uint64)
    for out, context in zip(slots, contexts, strict=True):
        np.bitwise_xor(context[byte], spread, out=out)
    slots *= np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(64 - SLOT_BITS)
    return byte, node, bits[at], slots.view(np.int64)


def gathered(rows: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches joined until they have about ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in rows:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def count_contexts(pairs: DataFrame, code: tuple, others: DataFrame | None = None) -> DataFrame:
    """How often a 0 and a 1 came in each slot, from ``pairs (word, marker, m)``.

    ``block, cells``: the last predictor is that of the nodes alone.  ``others``
    are counts of other pairs, which are added.
    """
    known = pairs.sparkSession.sparkContext.broadcast(code)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((HASHED + 1, 2 << SLOT_BITS), np.uint32)
        for batch in gathered(rows, 2 * SPAN):
            words, m = spellings(batch.column("word")), batch.column("m").to_numpy()
            marker = batch.column("marker").to_numpy()
            for a, b in spelled(words, SPAN):
                text = spell(words[a:b], marker[a:b])
                places, number = beginnings(text)
                times = np.bincount(number, m[a:b][text.word], len(places)).astype(np.uint32)
                for i in range(0, len(places), BEGINNINGS):
                    byte, node, bit, slots = decisions(text, places[i:i + BEGINNINGS], known.value)
                    weight = times[i:i + BEGINNINGS][byte]
                    for cells, at in zip(table, (*slots, node), strict=True):
                        np.add.at(cells, at * 2 + bit, weight)
        for i, cells in enumerate(table):
            for at in range(0, len(cells), 2 * BLOCK):
                part = cells[at:at + 2 * BLOCK]
                if part.any():
                    yield pa.RecordBatch.from_arrays([pa.array([i << 16 | at // (2 * BLOCK)], pa.int32()), pa.array([_packed(part)], pa.binary())], names=["block", "cells"])

    def total(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = lambda: pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([_packed(cells)], pa.binary())], names=["block", "cells"])
        block, cells = None, None
        for batch in rows:
            for b, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if b != block:
                    if block is not None:
                        yield done()
                    block, cells = b, np.zeros(2 * BLOCK, np.uint64)
                cells += _unpacked(part)
        if block is not None:
            yield done()

    sent = pairs.select("word", "marker", "m").mapInArrow(count, "block int, cells binary")
    sent = sent if others is None else sent.union(others)
    return sent.repartition("block").sortWithinPartitions("block").mapInArrow(total, "block int, cells binary")


def predict(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Predictions of all slots from their ``counts``: a byte for each, and the log-odds of the nodes alone.

    A prediction's upper six bits are its log-odds and its lower two how often
    the context was seen.
    """
    def tell(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, 1):
            block, cells = batch.column(0)[0].as_py(), _unpacked(batch.column(1)[0].as_py())
            zero, one = cells[0::2] + 0.1, cells[1::2] + 0.1
            odds = np.log(one / zero)
            seen = np.digitize(zero + one, (1.5, 6, 40))
            out = odds.astype(np.float32) if block >> 16 == HASHED else (np.clip(np.rint(odds * 5), -31, 31) + 32).astype(np.uint8) << 2 | seen.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([out.tobytes()], pa.binary())], names=["block", "cells"])

    predictions, alone = np.full((HASHED, 1 << SLOT_BITS), 32 << 2, np.uint8), np.zeros(2 * BLOCK, np.float32)
    for block, cells in counts.mapInArrow(tell, "block int, cells binary").collect():  # 17 MB, whatever the corpus
        at = (block & 0xFFFF) * BLOCK
        if block >> 16 == HASHED:
            alone[at:at + BLOCK] = np.frombuffer(cells, np.float32)
        else:
            predictions[block >> 16][at:at + BLOCK] = np.frombuffer(cells, np.uint8)
    return predictions, alone


def looked_up(node: np.ndarray, slots: np.ndarray, predictions: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bit's predictions: a row for each hashed predictor, and the log-odds of its node alone."""
    return np.stack([table[at] for table, at in zip(predictions, slots, strict=True)]), alone[node]


def mixed_odds(found: np.ndarray, alone: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Each bit's gate, its predictors' log-odds, and their weighted sum."""
    gate = ((found[-3] & 3) << 4 | (found[-2] & 3) << 2 | found[-1] & 3).astype(np.int64)
    inputs = [*(((found >> 2).view(np.int8) - np.int8(32)).astype(np.float32) / np.float32(5)), alone]
    total = weights[0].take(gate) * inputs[0]
    for w, x in zip(weights[1:], inputs[1:], strict=True):
        total += w.take(gate) * x
    return gate, inputs, np.clip(total, -12, 12)


def refined(gate: np.ndarray, odds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The probability of a 1: half the mix's, half how often such mixes were right."""
    p = 1 / (1 + np.exp(-odds))
    return (p + table[gate, np.rint(odds * 2).astype(np.int64) + 24]) / 2


def teach_gates(words: list[bytes], marker: np.ndarray, code: tuple, predictions: np.ndarray, alone: np.ndarray, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gates' weights after some words, and how often each mix was right and was met.

    The weights follow the error of each small batch of bits, in three turns.
    """
    weights = np.full((HASHED + 1, 64), 0.25, np.float32)
    right, met = np.zeros(64 * 49), np.zeros(64 * 49)
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for turn in range(3):
        for i, (a, b) in enumerate(spelled(words, PIECE)):
            if i < len(kept):
                bits, found, own = kept[i]
            else:
                text = spell(words[a:b], marker[a:b])
                _, node, bits, slots = decisions(text, np.arange(len(text.word)), code)
                bits = bits.astype(np.int8)
                found, own = looked_up(node, slots, predictions, alone)
                if i < KEPT_PIECES:
                    kept.append((bits, found, own))
            for at in range(0, len(bits), 4096):
                part = slice(at, at + 4096)
                bit = bits[part].astype(np.int64)
                gate, inputs, odds = mixed_odds(found[:, part], own[part], weights)
                error = bit - 1 / (1 + np.exp(-odds))
                each = np.maximum(np.bincount(gate, minlength=64), 30)
                for w, x in zip(weights, inputs, strict=True):
                    w += rate / (1 + turn) * np.bincount(gate, error * x, 64) / each
                if turn == 2:
                    mark = gate * 49 + np.rint(odds * 2).astype(np.int64) + 24
                    right += np.bincount(mark, bit, 64 * 49)
                    met += np.bincount(mark, minlength=64 * 49)
    return weights, right, met


def learn_gates(texts: DataFrame, markers: dict[bytes, int], code: tuple, predictions: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gates' weights and the table that refines their mixes, from all ``texts (text)``.

    Groups of texts teach gates of their own; each gate's weights are then
    averaged by how often the groups met it.
    """
    known = texts.sparkSession.sparkContext.broadcast((markers, code, predictions, alone))
    groups = F.greatest(F.lit(1), F.lit(texts.count() // GATE_DOCS))
    grouped = texts.select("text", F.xxhash64("text").alias("place")).withColumn("group", F.pmod("place", groups))

    def teach(table: pa.Table) -> pa.Table:
        markers, *model = known.value
        words, ids, begin = numbered_words(table.sort_by("place").column("text").combine_chunks())
        before, spelling = last_markers(ids, marker_numbers(words, markers), begin), spellings(words)
        weights, right, met = teach_gates([spelling[i] for i in ids.tolist()], before, *model)
        cells = np.concatenate(((weights * met.reshape(64, 49).sum(1)).ravel(), right, met))
        return pa.table({"cell": pa.array(np.arange(len(cells), dtype=np.int32)), "value": pa.array(cells.astype(np.float64))})

    size = (HASHED + 1) * 64
    total = np.zeros(size + 2 * 64 * 49)
    taught = grouped.groupBy("group").applyInArrow(teach, "cell int, value double")
    for cell, value in taught.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    known.destroy()
    right, met = total[size:].reshape(2, -1)
    each = met.reshape(64, 49).sum(1)
    weights = np.where(each > 0, total[:size].reshape(-1, 64) / np.maximum(each, 1), 0.25).astype(np.float32)
    usual = np.tile(1 / (1 + np.exp(-(np.arange(49) - 24) / 2)), 64)
    return weights, ((right + 20 * usual) / (met + 20)).astype(np.float32).reshape(64, 49)


def score_words(words: list[bytes], marker: np.ndarray, code: tuple, model: tuple) -> np.ndarray:
    """log10 of each word's probability after its marker."""
    out = np.zeros(len(words))
    for a, b in spelled(words, SPAN):
        if len(words[a]) > PIECE:
            parts = [words[a][i:i + PIECE // 2] for i in range(0, len(words[a]), PIECE // 2)]
            out[a] = score_words(parts, np.full(len(parts), marker[a]), code, model).sum()
            continue
        text = spell(words[a:b], marker[a:b])
        places, number = beginnings(text)
        told = np.empty(len(places))
        for i in range(0, len(places), BEGINNINGS):
            some = places[i:i + BEGINNINGS]
            byte, node, bit, slots = decisions(text, some, code)
            gate, _, odds = mixed_odds(*looked_up(node, slots, *model[:2]), model[2])
            one = refined(gate, odds, model[3])
            told[i:i + BEGINNINGS] = np.bincount(byte, np.log10(np.where(bit == 1, one, 1 - one)), len(some))
        out[a:b] = np.bincount(text.word, told[number], b - a)
    return out


def count_pairs(texts: DataFrame, markers: dict[bytes, int]) -> DataFrame:
    """``texts (text, counts)`` as ``PAIRS``: how often each word follows each marker, in all rows and in those that count."""
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, TOGETHER):
            words, ids, begin = numbered_words(batch.column(0))
            size = np.diff(begin, append=len(ids))
            counts = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), size)
            found = np.sort((ids * (MARKERS + 1) + last_markers(ids, marker_numbers(words, markers), begin)) << 1 | counts)
            first = np.flatnonzero(changes(found >> 1))
            pair = found[first] >> 1
            yield pa.RecordBatch.from_arrays([words.take(pa.array(pair // (MARKERS + 1))), pa.array((pair % (MARKERS + 1)).astype(np.int32)),
                                              pa.array(np.diff(first, append=len(found))), pa.array(np.add.reduceat(found & 1, first))], names=["word", "marker", "n", "m"])

    found = texts.mapInArrow(count, PAIRS)
    return found.groupBy("word", "marker").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))


def _pair_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each byte, from the counts of words."""
    total = np.zeros(65536)
    for batch in batches(rows, 20_000):
        words, n = spellings(batch.column(0)), batch.column(1).to_numpy().astype(float)
        data = np.frombuffer(b" " + b"".join(w + b" " if w else b"\n " for w in words), np.uint8).astype(np.int64)
        total += np.bincount(data[:-1] << 8 | data[1:], np.repeat(n, [len(w) + 1 if w else 2 for w in words]), 65536)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], names=["pair", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word, and the end as an empty one, is in all ``texts (text)``."""
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows, TOGETHER):
            words, ids, _ = numbered_words(batch.column(0))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(ids, minlength=len(words)))], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def find_markers(words: DataFrame) -> dict[bytes, int]:
    """The most frequent of all ``words (word, n)``, numbered from 1."""
    most = words.where(F.octet_length("word") > 0).orderBy(F.desc("n"), "word").limit(MARKERS).collect()
    return {bytes(r.word): i + 1 for i, r in enumerate(most)}


def sequences(words: pa.Array, ids: np.ndarray, begin: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words, and of each word of the texts with the one before and with the two before, in two rows.

    The texts come as ``numbered_words`` gives them.  Words have 64 bits, since
    their counts must be exact, and longer sequences ``bits``.
    """
    alone = np.append(END, word_hashes(b" ".join(spellings(words))))
    word = alone[ids]
    one, two = np.roll(word, 1), np.roll(word, 2)
    one[begin] = two[begin] = START
    two[begin[np.diff(begin, append=len(ids)) > 1] + 1] = START
    pair = word + one * _PLACE[0]
    short = np.uint64(64 - bits)
    return alone, np.stack([mix64(pair) >> short, mix64(pair + two * _PLACE[1]) >> short])


def within_texts(order: np.ndarray, new: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each item is in its own text, from the ``order`` that brings equal ones together, each kind's first one marked as ``new``."""
    run = np.cumsum(new | changes(text[order])) - 1
    out = np.empty(len(order), np.int64)
    out[order] = np.bincount(run)[run]
    return out


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed byte by byte, without the high bytes that all values leave empty."""
    width = max(1, int(values.max(initial=0)).bit_length() + 7 >> 3)
    return bytes([width]) + zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    stored_bytes = np.frombuffer(zstandard.ZstdDecompressor().decompress(memoryview(data)[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((stored_bytes.shape[1], 8), np.uint8)
    out[:, :data[0]] = stored_bytes.T
    return out.view("<u8").ravel()


def count_sequences(texts: DataFrame, shares: int, bits: int, turn: int) -> DataFrame:
    """For each group of ``texts (text, held_out, group)``, how often its sequences are in texts that aren't held out.

    ``group, share, counts``: in order of ``share``, the counts belong to the
    group's distinct words and then to its longer sequences, each by rising
    hash.  ``shares`` is a power of two; words have a quarter as many, below 0.
    Turn 0 counts the even shares and turn 1 the odd ones, so that only half of
    all hashes are on disk at a time.
    """
    depth = shares.bit_length() - 1

    def ask(table: pa.Table) -> pa.Table:
        words, ids, begin = numbered_words(table.column("text").combine_chunks())
        alone, longer = sequences(words, ids, begin, bits)
        counts = np.repeat(~np.array(table.column("held_out").to_pylist(), bool), np.diff(begin, append=len(ids)))
        order = np.argsort(alone)
        order = order[(alone[order] >> np.uint64(66 - depth) & np.uint64(1)) == turn]
        own = (longer >> np.uint64(bits - depth) & np.uint64(1)) == turn
        found = np.sort(longer[own] << np.uint64(1) | np.broadcast_to(counts, longer.shape)[own])
        first = np.flatnonzero(changes(found >> np.uint64(1)))
        asked = []
        for distinct, n, low, least in ((alone[order], np.bincount(ids, counts, len(words))[order].astype(np.uint64), 66 - depth, -(shares >> 2)),
                                        (found[first] >> np.uint64(1), np.add.reduceat(found & np.uint64(1), first) if len(first) else found, bits - depth, 0)):
            share = (distinct >> np.uint64(low)).astype(np.int64) + least
            begins = np.flatnonzero(changes(share))
            for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(distinct)], strict=len(share) > 0):
                asked.append((int(share[a]), _packed(np.diff(distinct[a:b], prepend=np.uint64(0))), _packed(n[a:b])))
        share, hashes, n = zip(*asked, strict=True) if asked else ((), (), ())
        return pa.table({"group": pa.array([table.column("group")[0].as_py()] * len(asked), pa.int64()), "share": pa.array(share, pa.int64()),
                         "hashes": pa.array(hashes, pa.binary()), "counts": pa.array(n, pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpacked(h), dtype=np.uint64) for h in table.column("hashes").to_pylist()]
        found = np.concatenate(hashes)
        found -= found.min()
        order = in_order(found)
        first = np.flatnonzero(changes(found[order]))
        n = np.concatenate([_unpacked(c) for c in table.column("counts").to_pylist()])
        n[order] = np.repeat(np.add.reduceat(n[order], first), np.diff(first, append=len(n)))
        parts = np.split(n, np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table({"group": table.column("group"), "share": table.column("share"), "counts": pa.array([_packed(p) for p in parts], pa.binary())})

    asked = texts.groupBy("group").applyInArrow(ask, "group long, share long, hashes binary, counts binary")
    return asked.groupBy("share").applyInArrow(total, "group long, share long, counts binary")


def pair_hashes(words: np.ndarray, marker: np.ndarray) -> np.ndarray:
    """Hashes of pairs of a word, given by its hash, and a marker."""
    return mix64(words + (marker.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))


def spell_frequent(pairs: DataFrame, known: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in rising order, of the most frequent ``pairs (word, marker, n)``, and log10 of their spelling's probability.

    ``known`` holds the markers, the code and the model.
    """
    level = F.floor(F.log2("n") * 8)
    least, most = 0, 0
    for row in pairs.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        most += row["count"]
        if most > MOST_PAIRS:
            least = row.level + 1
            break

    def tell(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(rows, 2 * SPAN):
            words, marker = spellings(batch.column("word")), batch.column("marker").to_numpy()
            hashes = np.full(len(words), END)
            hashes[np.fromiter(map(len, words), np.int64, len(words)) > 0] = word_hashes(b" ".join(words))
            told = score_words(words, marker, *known.value[1:]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([pair_hashes(hashes, marker).tobytes()], pa.binary()), pa.array([told.tobytes()], pa.binary())], names=["pairs", "told"])

    rows = pairs.where(level >= least).select("word", "marker").mapInArrow(tell, "pairs binary, told binary").collect()
    hashes, told = (np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate((np.uint64, np.float32)))
    order = in_order(hashes)
    return hashes[order], told[order]


class Speller:
    """Scores words by their spelling, and remembers the pairs of word and marker that it met."""

    def __init__(self, markers: dict[bytes, int], code: tuple, model: tuple, frequent: tuple[np.ndarray, np.ndarray]) -> None:
        self.markers, self.code, self.model, self.frequent = markers, code, model, frequent
        self.forget(MOST_WORDS)

    def forget(self, size: int) -> None:
        self.words = Vocabulary()
        self.told = np.full((size, MARKERS + 1), np.nan, np.float32)

    def score(self, words: pa.Array, hashes: np.ndarray, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word's spelling, for texts as ``numbered_words`` gives them and the words' hashes."""
        if len(self.words) + len(words) > len(self.told):
            self.forget(max(MOST_WORDS, len(words)))
        spelling = spellings(words)
        flat = np.fromiter(map(self.words.__getitem__, spelling), np.int64, len(spelling))
        before, told = last_markers(ids, marker_numbers(words, self.markers), begin), self.told.ravel()
        pair = flat[ids] * (MARKERS + 1) + before
        new = np.flatnonzero(np.isnan(told[pair]))
        order = in_order(pair[new].view(np.uint64))
        new = new[order[changes(pair[new][order])]]
        asked = pair_hashes(hashes[ids[new]], before[new])
        order = in_order(asked)
        new, asked = new[order], asked[order]
        keys, values = self.frequent
        at = np.searchsorted(keys, asked)
        found = np.append(keys, np.uint64(0))[at] == asked if len(keys) else np.zeros(len(asked), bool)
        found &= at < len(keys)
        told[pair[new[found]]] = values[at[found]]
        new = new[~found]
        told[pair[new]] = score_words([spelling[i] for i in ids[new].tolist()], before[new], self.code, self.model)
        return told[pair]


class Seen(NamedTuple):
    """What is known of the words of some texts."""

    after: np.ndarray  # how often each was seen alone, after the word before it and after the two before, in three rows
    before: np.ndarray  # how often what comes before it in these was seen
    cell: np.ndarray  # where its shares of the mix are kept
    spelling: np.ndarray  # log10 of its spelling's probability
    begin: np.ndarray  # where texts begin


def read_seen(batch: pa.RecordBatch, n_words: int, n_texts: int) -> Seen:
    """Shares depend on how often the words before were seen, and on which of the last sequences were known.

    A copied text goes on with known sequences, and a new one doesn't, however
    many copies the corpus holds.
    """
    parts = [_unpacked(s).reshape(4, -1) for s in batch.column("seen").to_pylist()]
    size = np.array([p.shape[1] for p in parts])
    own = ~np.array(batch.column("held_out").to_pylist(), bool)
    stored_rows, begin = np.concatenate(parts, 1), np.cumsum(size) - size
    seen, spelling = stored_rows[:3].astype(np.float64), stored_rows[3].astype(np.uint32).view(np.float32).astype(np.float64)
    before = np.empty((3, seen.shape[1]))
    before[0] = np.repeat(n_words - own * size, size)
    before[1:, 1:] = seen[:2, :-1]
    before[1:, begin] = np.repeat(n_texts, len(own)) - own
    place, recent = np.arange(seen.shape[1]) - np.repeat(begin, size), np.zeros(seen.shape[1], np.int64)
    for k in range(1, RECENT + 1):
        recent = recent * 2 + (np.roll(seen[2] > 0, k) & (place >= k))
    level = np.log2(np.maximum(before, 1)).astype(np.int64) + np.arange(3)[:, None] * LEVELS
    return Seen(seen, before, level << RECENT | recent, spelling, begin)


def learn_shares(scored: DataFrame, n_words: int, n_texts: int) -> np.ndarray:
    """How often words of training texts are among those that other texts have after the same words."""
    n_cells = 3 * LEVELS << RECENT

    def tally(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, known = np.zeros(n_cells), np.zeros(n_cells)
        for batch in batches(rows):
            seen = read_seen(batch, n_words, n_texts)
            follows = seen.before > 0
            met += np.bincount(seen.cell[follows], minlength=n_cells)
            known += np.bincount(seen.cell[follows], seen.after[follows] > 0, n_cells)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_cells, dtype=np.int32)), pa.array(met), pa.array(known)], names=["cell", "met", "known"])

    shares = np.full(n_cells, 0.5)
    rows = scored.where("not held_out").select("held_out", "seen").mapInArrow(tally, "cell int, met double, known double")
    for cell, met, known in rows.groupBy("cell").agg(F.sum("met"), F.sum("known")).collect():
        shares[cell] = (known + 0.5) / (met + 1)
    return shares


def mixed_scores(seen: Seen, shares: np.ndarray) -> np.ndarray:
    """log10 of each text's probability: the longest sequences get their share first, and leave the rest to shorter ones."""
    share = np.where(seen.before > 0, shares[seen.cell], 0)
    known, left = np.zeros(len(seen.spelling)), np.ones(len(seen.spelling))
    for order in (2, 1, 0):
        known += left * share[order] * seen.after[order] / np.maximum(seen.before[order], 1)
        left *= 1 - share[order]
    with np.errstate(divide="ignore"):
        each = np.logaddexp(np.log(known), np.log(left) + seen.spelling * np.log(10)) / np.log(10)
    return np.add.reduceat(each, seen.begin)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all ``docs (doc_id, text)`` by a model of those where ``held_out`` is false.

    ``score`` is log10 of the text's probability; for a text that isn't held
    out, its own word sequences don't count.  ``base_score`` is that of a
    plain word model with add-one smoothing: the sum of log10((c + 1) / (N + V
    + 1)) over the text's words and its end, where c of N words and ends in
    training are the same, and V are distinct.  ``n_known`` of ``n_tokens`` have
    c above 0.  ``bits_per_byte`` is over the bytes that the model reads.  Null
    and empty texts are just an end.  One in 16 training texts teaches the
    spelling's gates, from contexts counted on the others, since a context's
    worth shows on texts that it wasn't counted on.  Then the contexts are
    counted on all training texts.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), held_out.alias("held_out"),
                       F.pmod(F.xxhash64(F.lit(11), "text"), F.lit(16)).alias("part"))
    training = rows.where("not held_out")
    words = scratch.store(count_words(training), "word-counts")
    markers = find_markers(words)
    pairs = scratch.store(count_pairs(training.select("text", F.col("part") > 0), markers), "word-pairs")
    n_train, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    counts = np.zeros(65536)
    for pair, n in words.mapInArrow(_pair_counts, "pair int, n double").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    code = huffman(counts)
    most = scratch.store(count_contexts(pairs.where("m > 0"), code), "contexts")
    gates = learn_gates(training.where("part = 0"), markers, code, *predict(most))
    left = pairs.where("n > m").select("word", "marker", (F.col("n") - F.col("m")).alias("m"))
    model = (*predict(scratch.store(count_contexts(left, code, most), "contexts")), *gates)
    known = spark.sparkContext.broadcast((markers, code, model))
    frequent = spark.sparkContext.broadcast(spell_frequent(pairs, known))
    scratch.clear()
    below = float(n_train + distinct + 1)
    n_texts, n_bytes = rows.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_groups = max(LEAST_PARTS, n_bytes // GROUP_BYTES)
    shares = 1 << (max(LEAST_PARTS, n_bytes // SHARE_BYTES) - 1).bit_length()
    grouped = rows.select("doc_id", "held_out", "text", F.pmod(F.xxhash64("text", "doc_id"), F.lit(n_groups)).alias("group"))
    bits = min(63, int(n_bytes).bit_length() + 10)  # under one in 1,000 new sequences is taken for a known one
    kind = docs.schema["doc_id"].dataType.simpleString()
    speller: list[Speller] = []  # one for all groups of a task

    def read(texts: pa.Table, counts: pa.Table) -> pa.Table:
        if not speller:
            speller.append(Speller(*known.value, frequent.value))
        words, ids, begin = numbered_words(texts.column("text").combine_chunks())
        size, length = np.diff(begin, append=len(ids)), pc.binary_length(words).to_numpy().astype(np.int64)
        text, held = np.repeat(np.arange(len(begin)), size), np.array(texts.column("held_out").to_pylist(), bool)
        alone, longer = sequences(words, ids, begin, bits)
        told = np.concatenate([_unpacked(c) for c in counts.sort_by("share").column("counts").to_pylist()]).astype(np.int64)
        times = np.empty(len(words), np.int64)
        times[np.argsort(alone)] = told[:len(words)]
        total, own = np.empty((3, len(ids)), np.int64), np.empty((3, len(ids)), np.int64)
        order = in_order(ids.view(np.uint64))
        total[0], own[0] = times[ids], within_texts(order, changes(ids[order]), text)
        order = in_order(longer.ravel())
        new = changes(longer.ravel()[order])
        total[1:].reshape(-1)[order] = told[len(words):][np.cumsum(new) - 1]
        own[1:] = within_texts(order, new, np.tile(text, 2)).reshape(2, -1)
        own *= ~held[text]
        spelling = speller[0].score(words, alone, ids, begin).view(np.uint32) & np.uint32(0xFFFFF000)  # three digits are kept
        seen = np.concatenate(((total - own).astype(np.uint64), spelling[None].astype(np.uint64)))
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": pa.array(size, pa.int64()),
            "n_known": pa.array(np.bincount(text, total[0] > 0).astype(np.int64)), "base_score": pa.array(np.bincount(text, np.log10((times + 1) / below)[ids])),
            "n_bytes": pa.array(np.add.reduceat(length[ids], begin) + size),
            "seen": pa.array([_packed(p.ravel()) for p in np.split(seen, np.cumsum(size)[:-1], 1)], pa.binary())})

    even, odd = (scratch.store(count_sequences(grouped, shares, bits, turn), "sequence-counts") for turn in range(2))
    counts = even.union(odd)
    scored = Scratch(spark).store(grouped.groupBy("group").cogroup(counts.groupBy("group")).applyInArrow(
        read, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, n_bytes long, seen binary"), "scores")
    scratch.clear()
    learned = learn_shares(scored, n_train, n_texts)

    def mix(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(parts):
            score = mixed_scores(read_seen(batch, n_train, n_texts), learned)
            names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "n_bytes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(score)], names=[*names, "score"])

    mixed = scored.mapInArrow(mix, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, n_bytes long, score double")
    return mixed.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(n_train)).cast("long").alias("train_tokens"), "base_score",
        "score", (-F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte"))
