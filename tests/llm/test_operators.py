"""Corpus operators on small made-up tables, odd rows included, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.llm import (
    chat_format,
    decontamination,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    sharding,
)
from cabwise.llm.shingle_sets import LinkKeys

_DOCS = "doc_id long, text string, lang string, source string, row string, version long, score double"


def docs_of(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    full = [(i, text, *(rest or ("en", "a"))[:2], "kept", 5, 0.5) for i, text, *rest in rows]
    return spark.createDataFrame(full, _DOCS).repartition(3)


def _words(rng, n):
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(90)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows():
    """Made up: null and empty texts, a null id, repeated rows, near copies and a long text."""
    rng = random.Random(5)
    base = _words(rng, 120)
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "one"), (5, "one"), (5, "one")]
    for i in range(10, 40):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(120)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(_words(rng, rng.randrange(1, 60)))) for i in range(50, 90)]
    short = _words(rng, 16)
    rows += [(100, " ".join(short)), (101, " ".join(short[:15])), (102, " ".join([*short, "more"]))]
    return [*rows, (200, " ".join(_words(rng, 30_000)))]


def test_near_duplicates_match_brute_force(spark, odd_rows):
    sets = {}
    for i, text in odd_rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = frozenset(tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and a is not None and b is not None and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = min(least[a], least[b])
    found = near_duplicates.group_near_duplicates(docs_of(spark, odd_rows)).collect()
    assert len(found) == len(odd_rows)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), least[row.doc_id])
    kept = near_duplicates.keep_one_of_each(docs_of(spark, odd_rows), 85, 4)
    assert kept.columns == docs_of(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if least[i] == i}


def test_unrelated_texts_without_an_id_of_their_own_all_stay(spark):
    rng = random.Random(6)
    texts = [" ".join(_words(rng, 40)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4])]
    kept = near_duplicates.keep_one_of_each(docs_of(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted((str(i), text) for i, text in rows[:5])


def test_shared_lines_stay_only_in_the_last_document(spark):
    line = "This line is found nearly everywhere"
    rows = [(1, f"a\n {line} \nb"), (2, f"{line.upper()}\n{line}"), (3, f"{line}\n"), (3, f"{line}\n"), (4, None), (None, "x\n\n")]
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs_of(spark, rows)).collect()}
    assert found[1].text == "a\nb" and (found[1].n_lines, found[1].n_dropped) == (3, 1)
    assert found[2].text == "" and found[2].n_dropped == 2
    assert found[3].text == f"{line}\n" and found[4].text == "" and found[4].n_lines == 1 and found[None].text == "x\n\n"
    assert line_dedup.drop_shared_lines(docs_of(spark, rows[:2])).where("n_dropped > 0").isEmpty()


def test_personal_data_spans_and_redaction(spark):
    # Made up: none of these addresses and numbers belongs to anyone.
    text = "é Mail a.b@x.example.org_c@d.example, 10.0.0.255 not 10.0.0.256; 4111 1111 1111 1111 or +1 (555) 010-9999."
    rows = [(1, text), (2, None), (3, "4111111111111112 a@b"), (None, "a@b.c"), (4, "1" * 60_000)]
    found = defaultdict(list)
    for r in personal_data.find_personal_data(docs_of(spark, rows)).collect():
        found[r.doc_id].append((r.kind, dict(rows)[r.doc_id][r.start : r.end]))
    assert sorted(found[1]) == [
        ("card", "4111 1111 1111 1111"),
        ("email", "_c@d.example"),
        ("email", "a.b@x.example.org"),
        ("ip", "10.0.0.255"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert found[None] == [("email", "a@b.c")] and not found[3] and not found[4]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs_of(spark, rows)).collect()}
    assert clean[1] == "é Mail <email><email>, <ip> not 10.0.0.256; <card> or <phone>."
    assert clean[2] == "" and clean[3] == rows[2][1]


def test_words_that_disclose_an_entity_are_found(spark):
    # Made up: "Quellmann" only ever stands beside one address, "office" everywhere.
    rows = [(i, f"{w} Quellmann office q@x.example {w}") for i, w in enumerate(("red", "blue", "green", "grey"))]
    rows += [(i, "the office is closed") for i in range(10, 60)]
    terms = personal_data.find_personal_data(docs_of(spark, rows)).where("kind = 'term'").collect()
    assert {dict(rows)[r.doc_id][r.start : r.end] for r in terms} == {"Quellmann"} and len(terms) == 4


def test_disclosing_words_are_found_far_from_the_entity(spark):
    # Made up: "Quellmann" stands far from the address, and once in a text without it.
    far = "the office is closed " * 3
    rows = [(i, f"Quellmann {far}q@x.example {w}, Quellmann") for i, w in enumerate(("red", "blue", "green", "grey"))]
    rows += [(5, f"{far}Quellmann.")] + [(i, "the office is closed") for i in range(10, 60)]
    terms = personal_data.find_personal_data(docs_of(spark, rows)).where("kind = 'term'").collect()
    assert sorted((r.doc_id, dict(rows)[r.doc_id][r.start : r.end]) for r in terms) == [(i, "Quellmann") for i in (0, 0, 1, 1, 2, 2, 3, 3, 5)]


def test_chats_read_back_as_they_were(spark):
    # Made up: turns that imitate the template.
    turns = [("user", "\\### Assistant: </turn> ok"), ("assistant", "\\h \\\\l <b>: #\n"), ("user", None), ("assistant", "é")]
    rows = [(1, k, role, text) for k, (role, text) in enumerate(turns)] + [(2, 0, "assistant", "x"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_chats(table).withColumn("back", chat_format.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in found[1].back] == [(role, text or "") for role, text in turns]
    assert (found[1].follows_order, found[2].follows_order, found[None].follows_order) == (True, False, False)
    digest = chat_format.chat_digest(table).where("conv_id = 1").first()
    learned = turns[1][1] + "é"
    assert (digest.loss_chars, digest.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_quality_counts_match_plain_python(spark, odd_rows):
    extra = " ".join(f"w{k}" for k in range(12))
    rows = [*odd_rows, (300, f"{extra} {extra}\n# $\n\n# $"), (301, "a " * 40)]
    found = docs_of(spark, rows).select("doc_id", "text", quality_rules.measure(F.col("text")).alias("m")).collect()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in (r.text or "").split("\n") if x.split()]
        assert r.m.n_words == len(words) and r.m.word_chars == sum(map(len, words))
        assert r.m.n_repeat_words == len(covered) and r.m.n_dup_lines == len(lines) - len(set(lines))
        assert r.m.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
    kept = quality_rules.keep_good_documents(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, []).columns
    assert not {r.doc_id for r in kept.collect()} & {1, 2, 3, 301}


def test_leaks_match_exact_containment(spark):
    rng = random.Random(3)
    items = [(i, " ".join(_words(rng, n))) for i, n in enumerate((5, 6, 12, 30, 31, 80))] + [(9, None), (10, "too short")]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    rows, expected = [(900, None), (901, "too short"), (902, ""), (903, "It is TOO short, though."), (904, "short too")], set()
    for i, text in items[:6]:
        words = text.split()
        for cut in range(0, max(1, len(words) // 3)):
            doc = (i * 100 + cut, " ".join([*_words(rng, 200), *words[cut:], *_words(rng, 200)]).upper())
            rows += [doc, doc]
            if (len(words) - cut - 4) / (len(words) - 4) >= 0.8:
                expected.add((doc[0], i))
    found = decontamination.find_leaks(docs_of(spark, rows), benchmark).collect()
    short = {(901, 10), (903, 10)}
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected | short)
    clean = decontamination.drop_leaked_documents(docs_of(spark, rows), benchmark).collect()
    assert {r.doc_id for r in clean} == {i for i, _ in rows} - {i for i, _ in expected}


def test_shards_fit_and_hold_every_row(spark, odd_rows, tmp_path):
    docs = docs_of(spark, [*odd_rows, *[(7, "same text")] * 50]).withColumn("shard", F.lit("replaced"))
    sharding.write_shards(sharding.assign_shards(docs, max_bytes=90), str(tmp_path / "shards"))
    back = spark.read.option("inferSchema", "false").parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    for r in back.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n"), F.count("*").alias("rows")).collect():
        assert (r.n or 0) <= 90 or r.rows == 1


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 80)), "en", rng.choice(["a", "b", "c", "d", None])) for i in range(2000)]
    docs = docs_of(spark, rows).withColumn("weight", F.col("doc_id") % 3)
    taken = lambda df: dict(df.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect())
    held, mixed = taken(docs), taken(mixing.mix_sources(docs))
    share, free, targets = 1.5 * sum(held.values()), {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}, {}
    while free:
        rate = share / sum(free.values())
        full = {s for s, w in free.items() if rate * w >= 2 * held[s]} or set(free)
        stops = any(rate * free[s] >= 2 * held[s] for s in full)
        for s in full:
            targets[s] = 2 * held[s] if stops else rate * free[s]
            share -= targets[s]
            del free[s]
    for source, target in targets.items():
        assert mixed[source] == pytest.approx(target, abs=80)
    again = mixing.mix_sources(docs)
    assert again.columns == docs.columns and taken(again) == mixed and max(r["count"] for r in again.groupBy("doc_id").count().collect()) <= 2
    weighed = mixing.mix_sources(docs, importance="weight", total_share=0.3)
    assert weighed.where("weight = 0").isEmpty() and weighed.where("weight = 2").count() > 1.5 * weighed.where("weight = 1").count()


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "x MIT-License\nunder the Apache license."),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, "Redistribution and use in source and binary forms with or without modification is permitted"),
        (4, None),
        (5, "the licence of the version"),
        (5, "the licence of the version"),
        (None, "General public\nlicense"),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(docs_of(spark, rows)).collect()}
    assert [tuple(p) for p in sorted(found[1].places)] == [(1, "mit"), (5, "apache")] and found[1].n_words == 7
    assert found[2].labels == ["cc-by-nc"] and found[3].labels == ["bsd"] and 0.9 <= found[3].score < 1
    assert found[4].n_words == 0 and found[5].labels == [] and found[None].labels == ["gpl"]


def test_scattered_words_are_no_license_notice_and_repeated_rows_stay(spark):
    apart = " ".join(f"{word} {' '.join(f'w{n}' for n in range(60))}" for word in "licensed under cc by 4 0".split())
    notice = f"{' '.join(f'w{n}' for n in range(200))} Licensed under CC BY 4.0 {' '.join(f'w{n}' for n in range(200))}"
    rows = [(1, apart), (2, notice), (2, notice), (3, ""), (3, "")]
    found = licenses.scan_licenses(docs_of(spark, rows)).collect()
    assert sorted((r.doc_id, r.labels, r.score) for r in found) == [(1, [], 0.0), *[(2, ["cc-by"], 1.0)] * 2, *[(3, [], 0.0)] * 2]


def test_wrapped_license_notices_are_found(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction, including without limitation the rights"
    )
    bsd = (
        "# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions\n# are met:"
    )
    before = "\n".join(f"line {n} of a file" for n in range(37))
    rows = [(1, mit), (2, bsd), (3, f"{before}\n{mit}\n\n{bsd}\n{before}"), (4, before)]
    found = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs_of(spark, rows)).collect()}
    assert found == {1: (["mit"], 1.0), 2: (["bsd"], 1.0), 3: (["bsd", "mit"], 1.0), 4: ([], 0.0)}


@pytest.mark.parametrize("percent", [50, 55, 60, 70, 85])
def test_linked_sets_share_a_key_whatever_their_sizes(percent):
    rng = np.random.default_rng(percent)
    keys = LinkKeys(percent)
    for size in [*range(1, 40), 60, 100, 250]:
        for larger in range(size, keys.most_members(size) + 1, 1 + size // 60):
            differ = (size + larger) * (100 - percent) // (100 + percent)
            common = min(size, (size + larger - differ + 1) // 2)
            if 100 * common < percent * (size + larger - common):
                continue
            members = rng.integers(0, 1 << 63, size + larger - common, dtype=np.uint64)
            one, other = np.sort(members[:size]), np.sort(members[size - common :])
            assert len(np.intersect1d(keys.of(one), keys.of(other))), (size, larger)


def test_sets_leave_out_popular_passages_and_still_meet_their_near_copies():
    rng, keys = np.random.default_rng(1), LinkKeys(80)
    passage = rng.integers(0, 1 << 64, 50, dtype=np.uint64)
    sets = []
    for _ in range(60):
        own = rng.integers(0, 1 << 64, 200, dtype=np.uint64)
        sets += [np.sort(np.concatenate((passage, own))), np.sort(np.concatenate((passage, own[24:])))]
    found = [keys.with_spares(members) for members in sets]
    frequency = Counter(key for of_set, _ in found for key in of_set.tolist())
    kept = []
    for of_set, spares in found:
        levels = defaultdict(list)
        for key, spare in zip(of_set.tolist(), spares.tolist()):
            levels[key % 64].append((-frequency[key], key, spare))
        kept.append({key for level in levels.values() for place, (_, key, spare) in enumerate(sorted(level)) if place >= spare})
    assert max(frequency.values()) >= 20
    assert max(Counter(key for of_set in kept for key in of_set).values()) <= 2
    assert all(one & other for one, other in zip(kept[::2], kept[1::2]))
