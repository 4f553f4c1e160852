"""A plain-Python statement of the trace, segmentation and profile rules.

It works row by row on small inputs and shares no code with the library, so
the tests can compare the Spark plans with it.
"""

from __future__ import annotations

import math
import re as _re
from collections import defaultdict

import regex

WS = regex.compile(r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+")
RUNS = regex.compile(r"(?s)\p{Han}+|(?:(?!\p{Han})[\p{L}\p{N}])+|.")
HAN = regex.compile(r"\p{Han}")
CELL = _re.compile(r"-?[0-9]+")


def split_ws(text: str) -> list[str]:
    return [t for t in WS.split(text) if t]


def parse(line: str):
    """``(sword, dwell)`` of a well-formed line, else ``(None, first bad cell)``."""
    fields = line.split("\t")
    cells = fields[1:]
    for i, c in enumerate(cells, start=1):
        if not CELL.fullmatch(c) or not (-(2**63) <= int(c) < 2**63):
            return None, i
    return fields[0], [int(c) for c in cells]


def score(v: int) -> int:
    if v == -1:
        return 5
    if v == -2:
        return -1
    if 0 <= v <= 999:
        return 0
    if 1000 <= v <= 2999:
        return 1
    if v >= 3000:
        return 2
    return 0


def lexicon(rows) -> dict[str, int]:
    """Words with some entry freq > 0, each with its largest freq."""
    words: dict[str, int] = {}
    for word, freq in rows:
        if word is not None and freq is not None and freq > 0:
            words[word] = max(freq, words.get(word, 0))
    return words


def runs(text: str) -> list[str]:
    return RUNS.findall(text)


def is_han_run(run: str) -> bool:
    return bool(HAN.match(run))


def is_word_run(run: str) -> bool:
    return not is_han_run(run) and bool(regex.match(r"[\p{L}\p{N}]", run))


def all_words(text: str, words: dict[str, int]) -> list[str]:
    spans = []
    at = 0
    for run in runs(text):
        if is_han_run(run):
            found = [
                (at + i, n)
                for i in range(len(run))
                for n in range(2, len(run) - i + 1)
                if run[i : i + n] in words
            ]
            covered = {s + k for s, n in found for k in range(n)}
            spans += found + [(at + i, 1) for i in range(len(run)) if at + i not in covered]
        elif is_word_run(run):
            spans.append((at, len(run)))
        at += len(run)
    return [text[s : s + n] for s, n in sorted(spans)]


def best_path(text: str, words: dict[str, int]) -> list[str]:
    total = sum(words.values())
    out = []
    for run in runs(text):
        if not is_han_run(run):
            out.append(run)
            continue
        n = len(run)
        best = [(0, 0)] + [None] * n  # (cost, -length of the last piece)
        for e in range(1, n + 1):
            for k in range(1, e + 1):
                piece = run[e - k : e]
                f = words.get(piece, 1 if k == 1 else None)
                if f is None or best[e - k] is None:
                    continue
                cand = (best[e - k][0] + int(round(1e6 * math.log(total / f))), -k)
                if best[e] is None or cand < best[e]:
                    best[e] = cand
        pieces, e = [], n
        while e > 0:
            k = -best[e][1]
            pieces.append(run[e - k : e])
            e -= k
        out += reversed(pieces)
    return out


def profiles(lines, words):
    """``{(key, tag): (cnt, means)}`` from ``(key, line)`` pairs."""
    cnt = defaultdict(int)
    sums: dict = defaultdict(lambda: defaultdict(int))
    width: dict = defaultdict(int)
    for key, line in lines:
        sword, dwell = parse(line)
        if sword is None:
            continue
        scores = [score(v) for v in dwell]
        for tag in best_path(sword, words):
            cnt[key, tag] += 1
            width[key, tag] = max(width[key, tag], len(scores))
            for p, s in enumerate(scores):
                sums[key, tag][p] += s
    return {
        k: (c, [sums[k][p] / c for p in range(width[k])])
        for k, c in cnt.items()
    }


NEVER = -1e18


def _log(num: float, den: float) -> float:
    return math.log(num / den) if num > 0 and den > 0 else NEVER


def char_model(words: dict[str, int]):
    """Four-state (B, M, E, S) character model estimated from the dictionary."""
    han = {w: f for w, f in words.items() if regex.fullmatch(r"\p{Han}+", w)}
    counts: dict = defaultdict(int)
    for w, f in han.items():
        n = len(w)
        for i, ch in enumerate(w):
            counts[ch, "S" if n == 1 else "B" if i == 0 else "E" if i == n - 1 else "M"] += f
    totals: dict = defaultdict(int)
    for (_, s), c in counts.items():
        totals[s] += c
    vocab = len({ch for ch, _ in counts})
    single = float(sum(f for w, f in han.items() if len(w) == 1))
    multi = float(sum(f for w, f in han.items() if len(w) >= 2))
    b_e = float(sum(f for w, f in han.items() if len(w) == 2))
    b_m = float(sum(f for w, f in han.items() if len(w) >= 3))
    m_m = float(sum(f * (len(w) - 3) for w, f in han.items() if len(w) >= 3))
    start = {"B": _log(multi, single + multi), "S": _log(single, single + multi)}
    trans = {("B", "M"): _log(b_m, b_m + b_e), ("B", "E"): _log(b_e, b_m + b_e),
             ("M", "M"): _log(m_m, m_m + b_m), ("M", "E"): _log(b_m, m_m + b_m)}
    for prev in ("E", "S"):
        for nxt in ("B", "S"):
            trans[prev, nxt] = start[nxt]
    denom = {s: float(totals[s]) + vocab + 1 for s in "BMES"}

    def emit(ch, s):
        c = counts.get((ch, s))
        return math.log((c + 1) / denom[s]) if c is not None else math.log(1.0 / denom[s])

    return start, trans, emit


def viterbi_cut(block: str, model) -> list[str]:
    start, trans, emit = model
    froms = {"B": "ES", "M": "BM", "E": "BM", "S": "ES"}
    acc = {s: ((start[s] + emit(block[0], s)) if s in start else NEVER, s) for s in "BMES"}
    for ch in block[1:]:
        nxt = {}
        for to in "BMES":
            a, b = froms[to]
            pa, pb = acc[a][0] + trans.get((a, to), NEVER), acc[b][0] + trans.get((b, to), NEVER)
            p, path = (pa, acc[a][1]) if pa >= pb else (pb, acc[b][1])
            nxt[to] = (p + emit(ch, to), path + to)
        acc = nxt
    states = acc["E"][1] if acc["E"][0] >= acc["S"][0] else acc["S"][1]
    out, at = [], 0
    for m in _re.findall("BM*E|BM*|S|M+E?|E", states):
        out.append(block[at : at + len(m)])
        at += len(m)
    return out


def new_words(text: str, words: dict[str, int], model) -> list[str]:
    out: list[str] = []
    block = ""
    for tok in best_path(text, words) + [None]:
        if tok is not None and len(tok) == 1 and HAN.match(tok) and tok not in words:
            block += tok
            continue
        if block:
            out += viterbi_cut(block, model) if len(block) >= 2 else [block]
            block = ""
        if tok is not None:
            out.append(tok)
    return out
