"""What the reports over a folder of tables return, against plain Python, odd and very long rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cabwise.llm import chat_format, licenses, line_dedup, mixing, personal_data

_SPACE = " \t\n\x0b\f\r"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    """Made up: shared lines, invented personal data and license phrases, empty and null texts, and a very long text."""
    rng = random.Random(11)
    shared = [f"This passage number {n} stands in many documents." for n in range(6)]
    private = [
        "write to jo.smith@mail.example.org or x@y", "at 10.0.0.255 not 10.0.0.256 nor 1.2.3.4.5", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
        "call +44 (0)20 7946 0958 now", "é+1 555 010 9999!", "the MIT License and the apache\nlicense", "GNU General Public License",
    ]
    line = lambda: rng.choice([*shared, *[f"  {s.upper()}\t" for s in shared], *private, "", "short", f"own line {rng.random()}", "naïve Ünïcode 文字"])
    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    return [*rows, (100, None), (101, ""), (102, "\n\n"), (103, "\n".join(line() for _ in range(20_000)))]


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", [None, "b", "a", "é", "c"][i % 5]) for i, text in documents]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def _reported(frame, *columns):
    return {row[0]: tuple(row)[1:] for row in frame.select("doc_id", *columns).collect()}


def test_shared_lines(spark, documents, tables):
    holders = defaultdict(set)
    key = lambda line: line.strip(_SPACE).translate(_LOWER)
    for i, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    assert _reported(line_dedup.shared_line_report(spark, tables), "n_lines", "n_dropped", "kept_sha256") == want


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, documents, tables):
    got = _reported(personal_data.personal_data_report(spark, tables), *[f"n_{kind}" for kind in _KINDS], "base_sha256", "spans")
    assert got.keys() == {i for i, _ in documents}
    for i, text in documents:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, (pattern, is_valid)) in enumerate(_KINDS.items())
            for m in re.finditer(pattern, text or "")
            if is_valid(m.group())
        ]
        base = [name for *_, name in sorted(spans)]
        counts = tuple(sum(name.startswith(f"{kind}:") for name in base) for kind in _KINDS)
        assert got[i][:5] == (*counts, _sha(",".join(base))), i
        assert [name for name in got[i][5].split(",") if name and not name.startswith("term:")] == base


def test_license_phrases(spark, documents, tables):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    want = {}
    for i, text in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    assert _reported(licenses.license_report(spark, tables), "n_words", "n_base", "first_word", "last_word", "base_labels") == want


def test_source_mix(spark, documents, tables):
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in documents}
    source = {i: [None, "b", "a", "é", "c"][i % 5] for i, _ in documents}
    held = {name: sum(sizes[i] for i in sizes if source[i] == name) for name in ("a", "b", "c", "é", None)}
    weight = dict(zip(held, (3, 1, 2, 3, 1)))
    target, left, open_ = {}, 1.5 * sum(held.values()), set(held)
    while open_:
        share = {name: left * weight[name] / sum(weight[n] for n in open_) for name in open_}
        full = {name for name in open_ if share[name] > 2 * held[name]}
        target |= {name: 2 * held[name] for name in full} if full else share
        left -= sum(2 * held[name] for name in full)
        open_ = open_ - full if full else set()
    got = _reported(mixing.source_mix(spark, tables), "size", "source_size", "target", "taken")
    assert got.keys() == sizes.keys()
    for i, (size, source_size, wanted, taken) in got.items():
        assert (size, source_size) == (sizes[i], held[source[i]]) and wanted == pytest.approx(target[source[i]])
        assert 0 <= taken <= 2 * size
    for name in held:
        largest = max(sizes[i] for i in sizes if source[i] == name)
        assert abs(sum(got[i][3] for i in got if source[i] == name) - target[name]) <= largest


def test_chats_read_back_from_their_format(spark):
    """Made-up chats whose texts hold the template's own markers."""
    rng = random.Random(4)
    pieces = ["### ", ": ", " </turn>\n", "\\", "\\h", "<", "#", "é文", "", "word " * 3]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", "".join(rng.choices(pieces, k=5))) for c in range(20) for t in range(rng.randrange(1, 7))]
    rows += [(50, 0, "user", None), (50, 1, "assistant", "long " * 50_000), (51, 0, None, "x"), (51, 0, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in chat_format.chat_digest(table).collect()}
    chats = defaultdict(list)
    for conv, _, role, text in rows:
        chats[conv].append((role or "", text or ""))
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        want = (len(turns), _sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), _sha(learned))
        row = got[conv]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == want
        assert row.formatted_chars >= sum(len(role) + len(text) for role, text in turns)
