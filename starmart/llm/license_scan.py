"""Finding licence phrases and notices with one suffix automaton of all templates.

The automaton accepts every run of words of any template.  Streaming a text
through it gives, at each word, the longest run ending there that some template
also has.  Long runs that follow each other in a text and in a template are
chained, and a notice is reported when its chain covers enough of it, so edited
and re-wrapped notices are found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.license_texts import NOTICES, PHRASES
from starmart.llm.words import ALPHANUMERIC, scan_words, slices

_SLICE_BYTES = 4 << 20
# Words of a run that counts as evidence for a notice, words skipped between two runs, share to cover.
LONG_RUN = 4
MOST_GAP = 12
COVERED = 0.6


def _words(text: str) -> list[int]:
    return scan_words(pa.array([text]), ALPHANUMERIC).hashes.tolist()


@dataclass
class SuffixAutomaton:
    """A generalised suffix automaton: every template is added from the root."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    places: list[dict[int, int]] = field(default_factory=lambda: [{}])  # template -> position after the run

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.step) - 1

    def _split(self, above: int, state: int, word: int) -> int:
        copy = self._state(self.length[above] + 1, dict(self.step[state]), self.link[state])
        self.link[state] = copy
        while above >= 0 and self.step[above].get(word) == state:
            self.step[above][word] = copy
            above = self.link[above]
        return copy

    def add(self, template: int, words: list[int]) -> None:
        last = 0
        for end, word in enumerate(words, 1):
            known = self.step[last].get(word)
            if known is not None:
                exact = self.length[known] == self.length[last] + 1
                last = known if exact else self._split(last, known, word)
            else:
                above, last = last, self._state(self.length[last] + 1, {}, 0)
                while above >= 0 and word not in self.step[above]:
                    self.step[above][word] = last
                    above = self.link[above]
                if above >= 0:
                    known = self.step[above][word]
                    exact = self.length[known] == self.length[above] + 1
                    self.link[last] = known if exact else self._split(above, known, word)
            self.places[last].setdefault(template, end)

    def finish(self) -> None:
        """Let every state know a place in each template that has its run of words."""
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            for template, end in self.places[state].items():
                self.places[self.link[state]].setdefault(template, end)

    def matches(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state = self.step[state][word]
                length += 1
            yield state, length


class LicenseScanner:
    """The automaton of phrases and notices, and what is derived from it."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        templates = [(_words(text), label) for text, label in phrases.items()]
        self.phrases = len(templates)
        templates += [(_words(text), label) for label, text in notices.items()]
        self.labels = [label for _, label in templates]
        self.sizes = [len(words) for words, _ in templates]
        self.vocabulary = np.unique(np.array([w for words, _ in templates for w in words], np.uint64))
        self.automaton = SuffixAutomaton()
        for k, (words, _) in enumerate(templates):
            self.automaton.add(k, words)
        self.automaton.finish()
        ends = {}
        for k in range(self.phrases):
            state = 0
            for word in templates[k][0]:
                state = self.automaton.step[state][word]
            ends.setdefault(state, []).append(k)
        # Phrases that end where a state does: its own and those of all its suffixes.
        self.endings: list[list[int]] = [[] for _ in self.automaton.step]
        for state in sorted(range(1, len(self.endings)), key=self.automaton.length.__getitem__):
            self.endings[state] = ends.get(state, []) + self.endings[self.automaton.link[state]]

    def scan(self, runs: list[tuple[int, list[int]]]) -> tuple[list[tuple[int, int]], dict[int, float]]:
        """Phrase places (start, phrase) and covered share by notice, from runs of known words."""
        found: list[tuple[int, int]] = []
        chains: dict[int, tuple[int, int, int]] = {}  # notice -> text end, notice end, words covered
        covered: dict[int, float] = {}
        for begin, words in runs:
            steps = list(self.automaton.matches(words))
            for k, (state, length) in enumerate(steps):
                end = begin + k + 1
                found += [(end - self.sizes[p], p) for p in self.endings[state] if self.sizes[p] <= length]
                if length < LONG_RUN or (k + 1 < len(steps) and steps[k + 1][1] > length):
                    continue
                for notice, place in self.automaton.places[state].items():
                    if notice < self.phrases:
                        continue
                    text_end, notice_end, held = chains.get(notice, (-MOST_GAP, 0, 0))
                    follows = end - length - text_end <= MOST_GAP and place > notice_end
                    new = min(length, place - notice_end) if follows else length
                    held = held + new if follows else new
                    chains[notice] = (end, place, held)
                    covered[notice] = max(covered.get(notice, 0.0), held / self.sizes[notice])
        return found, covered


def scan_licenses(
    df: DataFrame,
    id_column: str,
    text_column: str,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Licence phrases and notices of every whole text.

    Returns id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, null without any),
    ``base_labels`` and ``labels`` (also of covered notices; sorted, joined by
    commas, empty without any) and ``score``, the largest share of a phrase or
    notice that the text covers.  A null text counts as empty; repeated rows are
    scanned one by one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, notices)
        known_words = scanner.vocabulary
        for batch in batches:
            for begin, end in slices(batch.column(1), _SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                words = scan_words(part.column(1), ALPHANUMERIC)
                at = np.minimum(np.searchsorted(known_words, words.hashes), len(known_words) - 1)
                known = known_words[at] == words.hashes
                joined = known[1:] & known[:-1] & (words.text[1:] == words.text[:-1])
                edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
                runs: dict[int, list[tuple[int, list[int]]]] = {}
                for start, stop in edges.reshape(-1, 2).tolist():
                    text = int(words.text[start])
                    run = (start - int(words.first[text]), words.hashes[start : stop + 1].tolist())
                    runs.setdefault(text, []).append(run)
                rows = []
                for row in range(len(part)):
                    places, covered = scanner.scan(runs[row]) if row in runs else ([], {})
                    starts = [start for start, _ in places]
                    base = {scanner.labels[p] for _, p in places}
                    more = {scanner.labels[n] for n, share in covered.items() if share >= COVERED}
                    rows.append(
                        (
                            len(places),
                            min(starts, default=None),
                            max(starts, default=None),
                            ",".join(sorted(base)),
                            ",".join(sorted(base | more)),
                            1.0 if places else min(1.0, max(covered.values(), default=0.0)),
                        )
                    )
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(words.first)),
                        *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)),
                    ],
                    names=[id_column, *_COLUMNS],
                )

    kind = df.schema[id_column].dataType.simpleString()
    schema = (
        f"`{id_column}` {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    return df.select(id_column, text_column).mapInArrow(scan, schema)


_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
