"""Suffixes of a text in sorted order, with common prefixes, by external induced sorting.

A suffix rises if it sorts before the one that starts a letter later, else it falls. The rising
suffixes that follow a falling one cut the text into pieces. The pieces are sorted and named by
rank, and the shorter text of their names is sorted in the same way, which puts these suffixes
in order. All others are induced: in a scan in sorted order, each suffix puts the one before it
into a priority queue, keyed by its first letter; equal letters leave in the order in which they
came. An upward scan induces the falling suffixes, a downward scan from those the rising ones.
The tuples in the queue carry the length of the prefix that they share with the one before them:
one letter more than the least shared prefix between their successors.

A scan takes as many tuples at a time as can't be overtaken by what they put into the queue.
Queues and arrays beyond a set size lie in unnamed files on the task's disk, which are gone with
the sort.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

MEMORY = 1 << 28  # bytes of one array or queue that stay in memory
END, BREAK, FIRST = 0, 1, 2  # letters: the text's end, the end of a part, the first letter for a byte
LONGEST = 250  # shared prefixes are counted up to here
SHORT = 1 << 21  # letters of a text of names that is sorted in memory
_RANGE = 1 << 15  # tuples whose turn comes together
_CHUNK = 1 << 20


def scratch(size: int, kind: type) -> np.ndarray:
    if size * np.dtype(kind).itemsize <= MEMORY:
        return np.zeros(size, kind)
    return np.memmap(tempfile.TemporaryFile(), kind, "w+", shape=(size,))


def _chunks(size: int) -> Iterator[slice]:
    return (slice(at, min(at + _CHUNK, size)) for at in range(0, size, _CHUNK))


class SuffixQueue:
    """A priority queue of tuples (letter, suffix, shared prefix). Letters are grouped into ranges,
    and the tuples of a range are sorted when its turn comes. Equal letters keep their order."""

    def __init__(self, ranges: np.ndarray):
        self.ranges = ranges  # of each letter
        self.waiting: list[list] = [[] for _ in range(int(ranges[-1]) + 1)]
        self.fresh: list[tuple[np.ndarray, ...]] = []
        self.held = self.new = 0
        self.file = None

    def push(self, letters: np.ndarray, suffixes: np.ndarray, shared: np.ndarray) -> None:
        if len(letters):
            self.fresh.append((letters, suffixes, shared))
            self.new += len(letters)
            if self.new > _CHUNK:
                self._deal()

    def _deal(self) -> None:
        if not self.fresh:
            return
        columns = [np.concatenate(c) for c in zip(*self.fresh, strict=True)]
        ranges = self.ranges[columns[0]]
        order = np.argsort(ranges, kind="stable")
        ranges, columns = ranges[order], [c[order] for c in columns]
        firsts = np.flatnonzero(np.diff(ranges, prepend=-1))
        for begin, end in zip(firsts, np.append(firsts[1:], len(ranges)), strict=True):
            self.waiting[ranges[begin]].append([c[begin:end] for c in columns])
        self.held += self.new
        self.fresh, self.new = [], 0
        if self.held * 17 > MEMORY:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for parts in self.waiting:
            for n, part in enumerate(parts):
                if isinstance(part, list):
                    parts[n] = (self.file.seek(0, 2), len(part[0]), [c.dtype for c in part])
                    for column in part:
                        self.file.write(column.tobytes())
        self.held = 0

    def _load(self, part: list | tuple) -> list[np.ndarray]:
        if isinstance(part, list):
            self.held -= len(part[0])
            return part
        at, size, kinds = part
        self.file.seek(at)
        return [np.frombuffer(self.file.read(size * kind.itemsize), kind) for kind in kinds]

    def take(self, number: int) -> tuple[np.ndarray, ...]:
        """All tuples of a range, sorted by letter."""
        self._deal()
        parts, self.waiting[number] = [self._load(p) for p in self.waiting[number]], []
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(c[order] for c in columns)


def _ranges(letters: np.ndarray, down: bool = False) -> np.ndarray:
    """The range of each letter, so that a range has few tuples or one letter."""
    counts = np.zeros(int(max(letters[c].max() for c in _chunks(len(letters)))) + 1, np.int64)
    for c in _chunks(len(letters)):
        found = np.bincount(letters[c])
        counts[:len(found)] += found
    counts = counts[::-1] if down else counts
    return np.unique((np.cumsum(counts) - counts) // _RANGE, return_inverse=True)[1].astype(np.uint16 if len(letters) < _RANGE ** 2 else np.int64)


def _rises(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix rises, and how often its first letter is repeated."""
    rising, runs = scratch(len(text), bool), scratch(len(text), np.uint8)
    rising[-1], runs[-1], after, up = True, 1, len(text) - 1, True
    for c in reversed(list(_chunks(len(text) - 1))):
        own, following = text[c], text[c.start + 1:c.stop + 1]
        places = np.arange(c.start, c.stop)
        ends = np.where(own != following, places + 1, after if c.stop == len(text) - 1 else last)
        ends = np.minimum.accumulate(ends[::-1])[::-1]
        rising[c] = text[ends] > own
        runs[c] = np.minimum(ends - places, LONGEST)
        last = int(ends[0])
    return rising, runs


def _words(text: np.ndarray, at: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, int]:
    """The next letters from each place as one number, and how many these are. From ``left``
    letters on, they count as greater than any letter."""
    if text.dtype == np.uint8:
        view = np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))
        words, each = view[np.minimum(at, len(view) - 1)].astype(np.uint64), 8
        words <<= (8 * np.maximum(at - (len(view) - 1), 0)).astype(np.uint64)
    else:
        words, each = (text[at].astype(np.uint64) << np.uint64(32)) | text[np.minimum(at + 1, len(text) - 1)].astype(np.uint64), 2
    masks = np.array([(1 << 64 - 64 // each * n) - 1 for n in range(each + 1)], np.uint64)
    return words | masks[np.minimum(left, each)], each


def _parted(items: np.ndarray, ranks: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items of equal rank told apart by their words: the items in order, their new ranks, and which still tie.

    A rank is the place of the first item that has it, and all items of a rank are given.
    """
    order = np.lexsort((words, ranks)) if ranks.any() else np.argsort(words)
    before, words, place = ranks[order], words[order], np.arange(len(items))
    group = np.diff(before, prepend=-1) != 0
    fresh = group.copy()
    fresh[1:] |= words[1:] != words[:-1]
    tied = ~fresh
    tied[:-1] |= ~fresh[1:]
    return items[order], before + np.maximum.accumulate(fresh * place) - np.maximum.accumulate(group * place), tied


def _order_in_memory(names: np.ndarray) -> np.ndarray:
    """The suffixes of a short text of names in order, by ranks of prefixes that double in length."""
    ranks, length = names.astype(np.int64), 1
    left = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    while len(left):
        left, found, tied = _parted(left, ranks[left], ranks[left + length])
        ranks[left] = found
        left, length = left[tied], 2 * length
    order = np.empty(len(names), np.int64)
    order[ranks] = np.arange(len(names))
    return order


def _names(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, bool]:
    """The rank of the piece from each start to the next one, which both include, and whether all differ."""
    names, distinct, base = scratch(len(starts), np.uint32), True, 0
    queue = SuffixQueue(_ranges(text))

    def length(pieces: np.ndarray) -> np.ndarray:
        return starts[np.minimum(pieces + 1, len(starts) - 1)] - starts[pieces] + 1

    for c in _chunks(len(starts)):
        queue.push(text[starts[c]].astype(np.int64), np.arange(c.start, c.stop), np.zeros(c.stop - c.start, np.uint8))
    for number in range(len(queue.waiting)):
        own = queue.take(number)[1]
        ranks, left, done = np.zeros(len(own), np.int64), np.arange(len(own)), 0
        while len(left):
            words, each = _words(text, np.minimum(starts[own[left]] + done, len(text) - 1), length(own[left]) - done)
            left, found, tied = _parted(left, ranks[left], words)
            ranks[left] = found
            done += each
            goes_on = length(own[left]) >= done
            distinct &= not (tied & ~goes_on).any()
            left = left[tied & goes_on]
        names[own] = ranks + base
        base += len(own)
    return names, distinct


def _shared(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Letters that each suffix shares with the one before it in a list, compared eight at a time."""
    out = scratch(len(suffixes), np.uint8)
    powers = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)
    for c in _chunks(len(suffixes)):
        left = np.arange(max(c.start, 1), c.stop)
        for done in range(0, LONGEST - 8, 8):
            one, other = (_words(text, np.minimum(suffixes[left - n] + done, len(text) - 1), np.full(len(left), 8))[0] for n in (0, 1))
            differ = one ^ other
            alike = np.where(differ == 0, 8, 7 - np.searchsorted(powers, differ, side="right"))
            out[left] += alike.astype(np.uint8)
            left = left[alike == 8]
            if not len(left):
                break
    return out


class _Prefixes:
    """The prefix that each suffix of a scan shares with the one before it, and those of the suffixes that it induces."""

    def __init__(self, runs: np.ndarray, letters: int):
        self.runs, self.since = runs, np.full(letters, LONGEST, np.uint8)  # least since the letter was last induced
        self.last = (-1, 0)

    def settle(self, keys: np.ndarray, suffixes: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """``shared`` where an induced suffix follows an induced one or a given one follows a given one.
        Between the two kinds, only repeats of the first letter are shared; between letters, nothing."""
        before, ahead = np.append(self.last[0], keys[:-1]), np.append(self.last[1], suffixes[:-1])
        shared = np.where(keys >> 1 == before >> 1, shared, 0).astype(np.uint8)
        seam = np.flatnonzero(keys == before + (keys & 1))
        seam = seam[keys[seam] != before[seam]]
        shared[seam] = np.minimum(self.runs[suffixes[seam]], self.runs[ahead[seam]])
        self.last = (int(keys[-1]), int(suffixes[-1]))
        return shared

    def induced(self, shared: np.ndarray, at: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """For suffixes induced at the places ``at``: one more than the least value since the last one with the same letter."""
        levels = [shared]
        while 2 ** len(levels) <= len(shared):
            half = 2 ** (len(levels) - 1)
            levels.append(np.append(np.minimum(levels[-1][:-half], levels[-1][half:]), np.zeros(half, np.uint8)))
        table = np.stack(levels)
        order = np.argsort(letters.astype(np.uint16), kind="stable")
        own, place = letters[order], at[order]
        first = np.diff(own, prepend=-1) != 0
        begin = np.where(first, 0, np.append(0, place[:-1]) + 1)
        level = np.frexp((place - begin + 1).astype(float))[1] - 1
        least = np.minimum(table[level, begin], table[level, place + 1 - (1 << level)])
        least[first] = np.minimum(least[first], self.since[own[first]])
        np.minimum(self.since, shared.min(), out=self.since)
        final = np.append(first[1:], True)[:len(own)]
        rest = np.append(np.minimum.accumulate(shared[::-1])[::-1], LONGEST)
        self.since[own[final]] = rest[place[final] + 1]
        out = np.empty(len(own), np.uint8)
        out[order] = np.minimum(least, LONGEST - 1) + 1
        return out


def _induce(text: np.ndarray, wanted: np.ndarray, down: bool, given: np.ndarray, shared: np.ndarray | None,
            runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All ``given`` suffixes and the ``wanted`` ones that they induce, in the order of the scan:
    suffixes, whether each was induced, and its shared prefix (if those of the given ones are known)."""
    ranges = _ranges(text, down)
    top, queue = len(ranges) - 1, SuffixQueue(ranges)

    def letter(at: np.ndarray) -> np.ndarray:
        own = text[at].astype(np.int64)
        return top - own if down else own

    counts = np.zeros(len(queue.waiting), np.int64)
    for c in _chunks(len(given)):
        counts += np.bincount(ranges[letter(given[c])], minlength=len(counts))
    prefixes = _Prefixes(runs, len(ranges)) if shared is not None else None
    begin = 0
    for number, count in enumerate(counts.tolist()):
        letters, suffixes, known = queue.take(number)
        more = np.asarray(given[begin:begin + count])
        keys = np.concatenate([2 * letters, 2 * letter(more) + 1])  # induced ones come first
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], np.concatenate([suffixes, more])[order]
        known = np.concatenate([known, np.zeros(count, np.uint8) if shared is None else shared[begin:begin + count]])[order]
        begin, window = begin + count, _RANGE
        while len(keys):
            own, before = keys[:window], suffixes[:window] - 1
            induces = wanted[before] & (before >= 0)
            ahead = letter(before)
            overtaken = own[1:] > np.minimum.accumulate(np.where(induces, 2 * ahead, 1 << 62))[:-1]
            n = int(overtaken.argmax()) + 1 if overtaken.any() else len(own)
            window = 4 * window if n == len(own) else max(2 * n, 1 << 10)
            found, alike = suffixes[:n], known[:n]
            at = np.flatnonzero(induces[:n])
            ahead, before, new = ahead[at], before[at], np.zeros(len(at), np.uint8)
            if prefixes:
                alike = prefixes.settle(own[:n], found, alike)
                new = prefixes.induced(alike, at, ahead)
            yield found, own[:n] & 1 == 0, alike
            keys, suffixes, known = keys[n:], suffixes[n:], known[n:]
            here = ranges[ahead] == number
            queue.push(ahead[~here], before[~here], new[~here])
            if here.any():
                ahead, before, new = ahead[here], before[here], new[here]
                order = np.argsort(ahead, kind="stable")
                place = np.searchsorted(keys, 2 * ahead[order], side="right")
                keys, suffixes, known = (np.insert(a, place, b[order]) for a, b in (
                    (keys, 2 * ahead), (suffixes, before), (known, new)))


def falling_suffixes(text: np.ndarray, shared: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of ``text``, the greatest first, in batches, each with the number of letters (up
    to ``LONGEST``) that it shares with the one before it.

    ``text`` ends with ``END``, which occurs only there.
    """
    rising, runs = _rises(text)
    turns = scratch(len(text), bool)
    for c in _chunks(len(text) - 1):
        turns[c.start + 1:c.stop + 1] = rising[c.start + 1:c.stop + 1] & ~rising[c]
    starts, at = scratch(int(np.count_nonzero(turns)), np.int64), 0
    for c in _chunks(len(text)):
        found = c.start + np.flatnonzero(turns[c])
        starts[at:at + len(found)] = found
        at += len(found)
    names, distinct = _names(text, starts)
    order = scratch(len(starts), np.int64)
    if distinct:
        order[names] = np.arange(len(starts))
    elif len(names) <= SHORT:
        order = _order_in_memory(names)
    else:
        at = len(order)
        for found, _ in falling_suffixes(names, shared=False):
            order[at - len(found):at] = found[::-1]
            at -= len(found)
    given = scratch(len(order), np.int64)
    for c in _chunks(len(order)):
        given[c] = starts[order[c]]
    known = _shared(text, given) if shared else None
    count = len(text) - int(np.count_nonzero(rising)) + 1
    falling, alike, at = scratch(count, np.int64), scratch(count + 1, np.uint8), 1
    falling[0] = len(text) - 1  # the end, which nothing induces
    for found, induced, common in _induce(text, ~rising, False, given, known, runs):
        end = at + int(np.count_nonzero(induced))
        falling[at:end], alike[at:end] = found[induced], common[induced]
        at = end
    # going down, a suffix follows the next greater one
    for found, _, common in _induce(text, rising, True, falling[::-1], alike[::-1] if shared else None, runs):
        yield found, common
