"""Remove byte strings that earlier documents hold, found with a run-length compressed index.

Only text around anchors that recur in the corpus can repeat; those fragments meet by anchor.
A task sorts the suffixes of its fragments into a Burrows-Wheeler transform and keeps just its
runs, which stay few however often a passage is copied. Streaming the fragments through the runs
then tells, for each start, with which other strings of the given length it agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices, text_bytes
from propflow.llm.repeated_passages import LAST_ID, recurring
from propflow.llm.winnowing import BYTE_CODES, Summed, anchors, contained, mix, span_hashes
from propflow.storage import cut_lineage

#: Length of the anchors. Shorter ones are fewer, but recur by chance in texts of common words.
SEED_BYTES = 20
#: Fragments indexed together, in bytes; all fragments of one anchor stay together, unless they
#: may be more than this. The strings around such an anchor meet one by one.
INDEX_BYTES = 1_500_000
#: A place is a hash of its text, which tells texts of one id apart, and behind it so many bits for where in the text.
PLACE_BITS = 31
IN_TEXT = (1 << PLACE_BITS) - 1


class RunLengthIndex:
    """Runs of the Burrows-Wheeler transform of texts that stand in ``data`` up to ``ends``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        self.length = length
        lengths = np.diff(ends, prepend=0)
        text = np.zeros(len(data) + len(ends), np.int64)  # a zero ends each text
        text[np.arange(len(data)) + np.repeat(np.arange(len(ends)), lengths)] = data.astype(np.int64) + 1
        stops = ends + np.arange(len(ends))
        order, same = self._sorted_suffixes(text, length)
        row_of = np.empty(len(text), np.int64)
        row_of[order] = np.arange(len(text))
        self.entry = row_of[stops]  # where streaming each text backwards begins
        self.lengths = lengths
        self.group_start = np.flatnonzero(~same)
        before = text[order - 1]
        self.run_start = np.flatnonzero(np.diff(before, prepend=-1))
        letter = before[self.run_start]
        size = np.diff(self.run_start, append=len(text))
        by_letter = np.argsort(letter, kind="stable")
        self.run_target = np.empty_like(size)
        self.run_target[by_letter] = np.cumsum(size[by_letter]) - size[by_letter]

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and whether each agrees with the one before on ``length`` letters."""
        n, agree = len(text), None
        letters = np.cumsum(np.bincount(text) > 0)
        bits = int(letters[-1]).bit_length()
        known, letters = min(63 // bits, length), letters[text]
        key = letters
        for i in range(1, known):
            key = (key << bits) | np.roll(letters, -i)
        order = np.argsort(key)
        key, tied, rank = key[order], np.arange(n), np.empty(n, np.int64)
        # As many ranks as fit into a number are compared at once: most often three.
        bits = n.bit_length()
        times = 63 // bits
        while True:
            head = np.flatnonzero(np.diff(key, prepend=-1))
            size = np.diff(head, append=len(tied))
            rank[order[tied]] = np.repeat(tied[head], size)
            if agree is None and times * known >= length:
                agree = rank.copy(), [*range(0, length - known, known), length - known]
            tied = tied[np.repeat(size > 1, size)]  # only these places are still to be sorted
            if not len(tied) or known >= n:
                break
            at = order[tied]
            key = rank[at]
            for i in range(1, times):
                key = (key << bits) | rank[(at + i * known) % n]
            by = np.argsort(key)
            order[tied], key = at[by], key[by]
            known *= times
        same = np.zeros(n, bool)
        if agree is not None:
            ranks, shifts = agree
            same[1:] = True
            for shift in shifts:
                part = ranks[(order + shift) % n]
                same[1:] &= part[1:] == part[:-1]
        return order, same

    def stream(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Walk all texts backwards side by side, one letter a step.

        Returns text, start and group of every string of the given length; strings are equal
        exactly if their groups are.
        """
        row, live = self.entry.copy(), np.arange(len(self.entry))
        found = [(np.zeros(0, np.int64),) * 3]
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            live = live[self.lengths[live] >= step]
            run = np.searchsorted(self.run_start, row[live], "right") - 1
            row[live] = self.run_target[run] + row[live] - self.run_start[run]
            if step >= self.length:
                found.append((live, self.lengths[live] - step, np.searchsorted(self.group_start, row[live], "right")))
        return tuple(np.concatenate(x) for x in zip(*found))


class SentFragments:
    """What a task has sent so far, so that it sends no younger copy of a fragment."""

    def __init__(self):
        self.content, self.age = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, content: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Which of these different fragments were not sent for an older text; they count as sent."""
        at = np.searchsorted(self.content, content)
        known = at < len(self.content)
        known[known] = self.content[at[known]] == content[known]
        new = ~known
        new[known] = self.age[at[known]] >= age[known]
        self.age[at[known & new]] = age[known & new]
        fresh = ~known
        self.content = np.insert(self.content, at[fresh], content[fresh])
        self.age = np.insert(self.age, at[fresh], age[fresh])
        return new


def first_holders(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts are in order of age. For each distinct string: its oldest text, and a start there."""
    if not len(ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text, start, group = RunLengthIndex(data, ends, length).stream()
    oldest = np.full(group.max(initial=0) + 1, len(ends))
    np.minimum.at(oldest, group, text)
    mine = oldest[group] == text
    return text[mine], start[mine]


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that an earlier document also has.

    ``docs`` needs doc_id and text, read as UTF-8 (null: empty). Earlier is a smaller doc_id; null
    ids are the last. Strings are judged on the input and never cross documents. Of rows that
    share an id but not the text, the hash of the text decides; equal rows share one result.

    Returns per row: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (binary).
    """
    seed = min(SEED_BYTES, length)
    window = length - seed + 1
    digest = F.hash("text")  # its last 20 bits come first
    one_text = F.xxhash64("key", "tie").alias("one_text")
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("key"),
                        (F.pmod(digest, F.lit(1 << 20)).cast("long") * 4096 + F.shiftrightunsigned(digest, 20)).alias("tie")).withColumn("one_text", one_text)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, texts = text_bytes(part.column("text"))
                text = np.repeat(np.arange(len(part)), np.diff(texts))
                codes = Summed(BYTE_CODES[data])
                yield part, data, texts, text, codes, *anchors(codes, texts[1:][text], seed, window)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, texts, text, codes, _, _, at in parts(batches):
            found = np.maximum(span_hashes(codes, at, at + seed), np.uint64(1))
            # Of copies of an anchor with all that a fragment may hold around it, the first and the last
            # tell how often it can matter, and whether more than one text holds it.
            around = mix(found + span_hashes(codes, np.maximum(at - window + 1, texts[text[at]]),
                                             np.minimum(at + length, texts[text[at] + 1])))
            order = np.argsort(around, kind="stable")
            new = np.diff(around[order].view(np.int64), prepend=0, append=0) != 0
            new[:1] = new[-1:] = True
            ends = order[new[:-1] | new[1:]]
            _, one, times = np.unique(mix(found[ends] + mix(text[at[ends]].astype(np.uint64))), return_index=True, return_counts=True)
            one = ends[one]
            row = text[at[one]]
            number = one - np.searchsorted(at, texts[:-1])[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[one].view(np.int64)), part.column("one_text").take(pa.array(row)), pa.array((times << PLACE_BITS) | number)],
                ["seed", "one_text", "times_number"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Parts with the starts whose anchor other texts have too. Its lone anchors come with a text as
        their numbers in it, which take far less room than the anchors."""
        for part, data, texts, text, codes, starts, anchor, at in parts(batches):
            numbers = part.column("alone").fill_null([])
            row = np.repeat(np.arange(len(part)), numbers.value_lengths().to_numpy())
            first = np.searchsorted(at, texts)
            lone = first[row] + numbers.flatten().to_numpy()
            own = lone < first[row + 1]  # two texts of one id might share their hash
            row, lone = row[own], at[lone[own]]
            found = np.maximum(span_hashes(codes, lone, lone + seed), np.uint64(1))
            alone = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)),
                                             pa.array(found.view(np.int64)))
            shared = recurring(text[starts], anchor, alone)
            yield part, data, texts, text, codes, starts[shared], anchor[shared]

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = SentFragments()
        for part, data, texts, text, codes, starts, anchor in candidates(batches):
            if not len(starts):
                continue
            # neighbouring strings with one anchor travel as one fragment, those of a frequent one alone
            single = contained(anchor, frequent)
            anchor[single] = span_hashes(codes, starts[single], starts[single] + length)
            head = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(anchor, prepend=anchor[:1] + 1) != 0) | single)
            begin = starts[head]
            end = starts[np.append(head[1:], len(starts)) - 1][:len(head)] + length
            ties = part.column("tie").to_numpy()
            age = part.column("key").to_numpy()[text[begin]]
            # of equal fragments in this batch only the oldest need be compared
            order = np.lexsort([begin, ties[text[begin]], age])
            content, one = np.unique(span_hashes(codes, begin[order], end[order]), return_index=True)
            pick = order[one]
            pick = pick[sent.add(content, age[pick])]
            begin, end = begin[pick], end[pick]
            ends = np.cumsum(end - begin)
            index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + (end - begin), end - begin)
            place = (ties[text[begin]] << PLACE_BITS) | (begin - texts[text[begin]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[head][pick].view(np.int64)), pa.array(age[pick]), pa.array(place),
                 pa.Array.from_buffers(pa.binary(), len(pick), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)),
                                                                pa.py_buffer(data[index])])],
                ["seed", "key", "place", "fragment"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "place", "n"]

        def firsts(table: pa.Table) -> pa.RecordBatch:
            table = table.sort_by([("key", "ascending"), ("place", "ascending")]).combine_chunks()
            column = table.column("fragment").chunk(0) if len(table) else pa.array([], pa.binary())
            data, ends_all = text_bytes(column)
            hashes = span_hashes(BYTE_CODES[data], ends_all[:-1], ends_all[1:])
            one = np.sort(np.unique(hashes, return_index=True)[1])
            # An anchor with one fragment has only whole copies of it; others go into the index.
            _, group, size = np.unique(table.column("seed").to_numpy()[one], return_inverse=True, return_counts=True)
            whole, one = one[size[group] == 1], one[size[group] > 1]
            data, ends = text_bytes(column.take(pa.array(one)))
            text, start = first_holders(data, ends[1:], length)
            order = np.lexsort([start, text])
            text, start = text[order], start[order]
            head = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
            rows = np.concatenate([whole, one[text[head]]])
            place = table.column("place").to_numpy()[rows]
            place[len(whole):] += start[head]
            runs = [np.diff(ends_all)[whole] - length + 1, np.diff(head, append=len(text))]
            return pa.RecordBatch.from_arrays(
                [pa.array(table.column("key").to_numpy()[rows]), pa.array(place), pa.array(np.concatenate(runs))], names)

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.column("fragment").nbytes for b in waiting) >= INDEX_BYTES:
                table = pa.Table.from_batches(waiting)
                keys = table.column("seed").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
                if cut:
                    yield firsts(table.slice(0, cut))
                    waiting = table.slice(cut).combine_chunks().to_batches()
        if waiting:
            yield firsts(pa.Table.from_batches(waiting))

    def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, texts, text, codes, starts, _ in candidates(batches):
            lists = part.column("firsts").fill_null([])
            row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
            place = lists.flatten().field("place").to_numpy()
            size = lists.flatten().field("n").to_numpy()
            begin = texts[row] + (place & IN_TEXT)
            steps = np.zeros(len(data) + 1, np.int32)
            np.add.at(steps, begin, 1)
            np.add.at(steps, begin + size, -1)
            first = np.cumsum(steps) > 0
            # a text may repeat a string that it holds first; such starts stay as well
            others = starts[~first[starts]]
            has_first, has_other = np.zeros((2, len(part)), bool)
            has_first[row], has_other[text[others]] = True, True
            others, held = others[has_first[text[others]]], np.flatnonzero(first)
            held = held[has_other[text[held]]]
            own = lambda at: mix(span_hashes(codes, at, at + length) + text[at].astype(np.uint64))
            first[others[contained(own(others), own(held))]] = True
            gone = starts[~first[starts]]
            steps = np.zeros(len(data) + 1, np.int32)
            steps[gone] += 1
            steps[gone + length] -= 1
            drop = np.cumsum(steps[:-1]) > 0
            head = drop & ~np.concatenate([[False], drop[:-1]])[:len(drop)]
            head[texts[:-1][np.diff(texts) > 0]] |= drop[texts[:-1][np.diff(texts) > 0]]
            count = lambda x: pa.array(np.bincount(text[x], minlength=len(part)).astype(np.int64))
            offsets = np.concatenate([[0], np.cumsum(~drop)])[texts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(texts)), count(drop), count(head),
                 pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data[~drop])])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    most = INDEX_BYTES // (length + window)
    lone, number = F.col("texts") == 1, F.col("number").bitwiseAND(IN_TEXT).cast("int")
    told = (keyed.select("text", "one_text").mapInArrow(seeds, "seed long, one_text long, times_number long").groupBy("seed")
            .agg(F.count(F.lit(1)).alias("texts"), F.sum(F.shiftright("times_number", PLACE_BITS)).alias("n"),
                 F.min("one_text").alias("one_text"), F.min("times_number").alias("number"))
            .where(lone | (F.col("n") > most)))
    # Written, so that the shuffles of one step are gone from disk when the next begins. Frequent
    # anchors, at most one in ``most``, stand in the row without a text.
    alone = cut_lineage(told.groupBy(F.when(lone, F.col("one_text")).alias("one_text"))
                        .agg(F.collect_list(F.when(lone, number)).alias("alone"),
                             F.collect_list(F.when(~lone, F.col("seed"))).alias("frequent")), "lone-anchors")
    row = alone.where("one_text is null").first()
    frequent = np.array(row.frequent if row else [], np.int64).view(np.uint64)
    seeded = keyed.join(alone.drop("frequent"), "one_text", "left").select("one_text", "key", "tie", "doc_id", "text", "alone")
    met = (seeded.mapInArrow(fragments, "seed long, key long, place long, fragment binary")
           .repartition("seed").sortWithinPartitions("seed"))
    firsts = cut_lineage(met.mapInArrow(index, "key long, place long, n long")
                         .withColumn("tie", F.shiftright("place", PLACE_BITS)).groupBy(one_text)
                         .agg(F.collect_list(F.struct("place", "n")).alias("firsts")), "first-holders")
    return seeded.join(firsts, "one_text", "left").select("doc_id", "text", "alone", "firsts").mapInArrow(
        removal, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document stand in strings of 50 bytes that an earlier document
    holds too, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
