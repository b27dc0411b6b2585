"""Corpus operators against plain Python on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, decontamination, language_model, license_scan, near_duplicates, pseudonyms, quality_rules, sharding, token_counts, toxicity
from tidemark.llm.words import span_hashes

LOWER = {i: i + 32 for i in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, repeated lines, nulls, empty and long texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ba", "Né", "t", "ou", "x."]) for _ in range(draw.randint(1, 4)))
    texts: list[str | None] = [" ".join(word() for _ in range(draw.randint(1, 90))) for _ in range(60)]
    for text in texts[:20]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += texts[:6] + [None, "", " \t\n", None, "one", "ONE", "a b c d", "same line\nsame line\nsame line\nother"]
    return texts + [" ".join(word() for _ in range(9000)), "x" * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, and columns named like those that operators add."""
    rows = [(i, text, -1, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, score string").repartition(3).cache()


def rows_of(frame) -> dict:
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def empty(docs):
    return docs.where("false")


def test_quality_measurements(docs):
    got = rows_of(quality_rules.rule_ledger(docs).select("doc_id", *quality_rules.MEASURES[:5]))
    for i, text in enumerate(made_up_texts()):
        words = SPACED.findall(text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.rule_ledger(empty(docs)).count() == 0


def test_rule_ablation_counts_texts_that_one_rule_alone_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (3,), (4,)], "failed_rules long")
    got = rows_of(quality_rules.rule_ablation(ledger))
    assert (got["few_words"], got["repeated_passages"], got["symbols"]) == ((3, 1), (2, 0), (1, 1))


def linked_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = SPACED.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, first in enumerate(sets):
        for b in range(a):
            both = len(first & sets[b])
            if both and 100 * both >= 75 * len(first | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(docs):
    assert rows_of(near_duplicates.near_duplicate_groups(docs)) == linked_groups(made_up_texts())
    assert near_duplicates.near_duplicate_groups(empty(docs)).count() == 0


def test_near_duplicates_in_one_large_group(spark):
    """Copies of one text with few to many changes: some link, some do not."""
    draw, original, texts = random.Random(3), [f"w{i}" for i in range(60)], []
    for _ in range(150):
        words = list(original)
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(60)] = f"c{draw.randrange(40)}"
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows_of(near_duplicates.near_duplicate_groups(frame)) == linked_groups(texts)


def test_benchmark_passages_equal_a_scan(spark, docs):
    texts = made_up_texts()
    items = [(0, " ".join(texts[0].split()[:30])), (1, texts[3]), (2, "one"), (3, None), (4, ""), (5, "absent words here"), (None, texts[5]), (7, texts[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set[str]] = {}
    for name, text in items:
        words = PLAIN.findall((text or "").translate(LOWER))
        if words and name is not None:
            for k in range(max(1, len(words) - 9)):
                windows.setdefault(tuple(words[k:k + 10]), set()).add(str(name))
    for limit in (decontamination.INDEX_BYTES, 200):
        got = rows_of(decontamination.find_benchmark_passages(docs, benchmark, index_bytes=limit))
        for i, text in enumerate(texts):
            words, hit, found = PLAIN.findall((text or "").translate(LOWER)), set(), set()
            for size in {len(w) for w in windows}:
                for k in range(len(words) - size + 1):
                    if names := windows.get(tuple(words[k:k + size])):
                        hit |= set(range(k, k + size))
                        found |= names
            assert got[i] == (len(words), sorted(hit), sorted(found))
    assert all(not r[1] for r in rows_of(decontamination.find_benchmark_passages(docs, benchmark.where("false"))).values())


def test_benchmark_passages_keep_every_row_with_a_large_benchmark(spark):
    rows = [(None, "a passage that is shared"), (None, "clean"), (1, "clean"), (1, "a passage that is shared"), (1, "clean"), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "passage that is"), (1, "shared"), (2, "absent"), (3, "is shared")], "item_id long, text string")
    few, many = (sorted(map(repr, decontamination.find_benchmark_passages(frame, benchmark, index_bytes=size).collect())) for size in (1000, 8))
    assert len(few) == len(rows) and few == many


def test_token_ids_equal_the_tokenizers_library(spark, docs):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    draw = random.Random(9)
    parts = [*"aBtheE '’sdlmrv019.,!\t\n\x85\xa0　éÉΣςİß漢한😀½_<|>", "<|endoftext|>", "We'LL", "́", "\x00", " "]
    odd = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 20))) for _ in range(800)]
    for frame, texts in ((docs, made_up_texts()), (spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), odd)):
        got = rows_of(bpe.encode_texts(frame, bpe.read_definition()))
        for i, text in enumerate(texts):
            ids = reference.encode(text or "", add_special_tokens=False).ids
            assert got[i] == (len(ids), np.array(ids, "<u4").tobytes(), reference.decode(ids, skip_special_tokens=False).encode())


def test_shared_prefixes_give_the_tokens_of_a_search_per_word():
    vocabulary = token_counts.vocabulary_of(["a", "b", "ab", "ba", "abc", "c", "ca", "é"])

    def search(word: str) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            top = (best[end - 1][0] + size * vocabulary.byte_score, best[end - 1][1] + size)
            for start in range(end):
                score = vocabulary.scores.get(word[start:end])
                if score is not None and best[start][0] + score > top[0]:
                    top = (best[start][0] + score, best[start][1] + 1)
            best.append(top)
        return best[-1][1]

    draw = random.Random(2)
    words = sorted({"".join(draw.choice("abcéx") for _ in range(draw.randint(0, 9))) for _ in range(2000)})
    assert token_counts.count_tokens(words, vocabulary) == [search(w) for w in words]


def test_word_counts_and_base_score(docs):
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    got = rows_of(language_model.score_texts(docs, training))
    texts = [SPACED.findall((t or "").translate(LOWER)) + [None] for t in made_up_texts()]
    counts = Counter(w for i, words in enumerate(texts) if zlib.crc32(str(i).encode()) % 10 for w in words)
    total = sum(counts.values())
    for i, words in enumerate(texts):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got[i][:3] == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i][3] == pytest.approx(base) and got[i][4] < 0
    assert language_model.score_texts(empty(docs), training).count() == 0


def test_word_and_pair_counts_stay_apart_with_many_ranges():
    texts = [" ".join(f"w{i}" for i in range(2000)), "w1 w2"]
    batch = pa.record_batch({"block": pa.array([0, 0], pa.int32()), "doc_id": [1, 2], "text": texts, "training": [True, True]})
    asked = language_model._ask((pa.scalar(0),), pa.Table.from_batches(language_model._pack_texts(iter([batch]))), 100_000).to_pylist()
    words = [r for r in asked if r["range"] < 100_000]
    assert sum(language_model._widen(r["counts"], len(r["keys"]) // 6).sum() for r in words) == 2004
    assert max(r["range"] for r in words) > 2**16


def test_toxicity_is_learned_from_words(spark):
    draw = random.Random(4)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        words = [f"w{draw.randrange(300)}" for _ in range(40)] + [draw.choice(["nasty", "vile"])] * toxic
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.where("doc_id < 600").select("doc_id", "toxic"))
    got = rows_of(toxicity.score_toxicity(frame, model))
    assert all((got[i][0] >= 0.7) == (label == 1) for i, _, label in rows[600:])
    assert got[900] == got[901] and 0 <= got[900][0] <= 1
    untrained = toxicity.train(frame.select("doc_id", "text"), frame.where("false").select("doc_id", "toxic"))
    assert set(rows_of(toxicity.score_toxicity(frame, untrained)).values()) == {(0.5,)}


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["card 4111111111111111, again 4111 1111 1111 1111.", "born 2001-02-28, not 2001-02-31", "from 10.0.0.1 not 999.1.2.3", "call +1 (058) 555-3468",
             "to some.one@mail.example.com!", "id 078-05-1120", None, "", "none 12345"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in pseudonyms.pseudonymize(frame, "key").orderBy("doc_id").collect()]
    shape = lambda text: re.sub("[0-9]", "9", text)
    first, second = re.fullmatch(r"card (\d{16}), again ([\d ]{19})\.", got[0]).groups()
    assert first == second.replace(" ", "") != "4" + "1" * 15
    digits = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(first))]
    assert sum(d // 10 + d % 10 for d in digits) % 10 == 0
    assert shape(got[1]) == shape(texts[1]) and "2001-02-28" not in got[1] and got[1].endswith("2001-02-31")
    assert got[2].endswith("not 999.1.2.3") and "10.0.0.1" not in got[2]
    assert shape(got[3]) == shape(texts[3]) and got[3] != texts[3] and "some.one" not in got[4] and shape(got[5]) == shape(texts[5]) != got[5]
    assert got[6:] == texts[6:]


def test_pseudonyms_of_national_formats(spark):
    """Made-up numbers and dates, as written in several countries."""
    values = ["31.12.1999", "12/31/1999", "31/12/1999", "3.4.1999", "1999/12/31", "+33 1 23 45 67 89", "+34 91 123 45 67", "(017) 555-7713", "01 23 45 67 89",
              "030 1234567", "+49 (0)30 1234567", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "3782 822463 10005"]
    kept = ["31.02.1999", "version 1.12.3", "12345 of 67890", "2.500.000", "pages 10-12"]
    frame = spark.createDataFrame([(i, f"see {v}, then") for i, v in enumerate(values + kept)], "doc_id long, text string")
    got = [r["text"][4:-6] for r in pseudonyms.pseudonymize(frame, "key").orderBy("doc_id").collect()]
    shape = lambda text: re.sub("[0-9]", "9", text)
    for value, new in zip(values, got):
        assert new != value and (shape(new) == shape(value) or value == "3.4.1999"), (value, new)
    assert got[len(values):] == kept
    iso = [f"{got[0][6:]}-{got[0][3:5]}-{got[0][:2]}", f"{got[1][6:]}-{got[1][:2]}-{got[1][3:5]}", f"{got[2][6:]}-{got[2][3:5]}-{got[2][:2]}", got[4].replace("/", "-")]
    assert len(set(iso)) == 1
    for account in got[11:13]:
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(pseudonyms.permute_digits(F.col("n"), F.lit("key")).alias("p")).distinct().where("length(p) = 3").count() == 1000


def test_license_notices(spark):
    texts = ["Some words. Released under the MIT License. More.", "licensed under cc by-nc 4.0", "license of the MIT", None, "All rights reserved"]
    got = rows_of(license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), license_scan.TEMPLATES))
    assert [[f["license"] for f in got[i][0]] for i in range(5)] == [["MIT"], ["CC-BY-NC-4.0"], [], [], ["All-rights-reserved"]]


def test_license_texts_versions_and_identifiers(spark):
    """Notices as works carry them, for works that are made up."""
    conditions = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
        are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""
    cases = {
        """Copyright Example. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""": ["MIT"],
        conditions + " THIS SOFTWARE IS PROVIDED BY THE AUTHOR": ["BSD-2-Clause"],
        conditions + """ 3. Neither the name of Example nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE AUTHOR""": ["BSD-3-Clause"],
        "The owner licenses this file to you under the Apache License, Version 2.0 (the License)": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "This work is licensed under the GNU General Public License, version 3": ["GPL-3.0"],
        """This is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by
        the Free Software Foundation, either version 3 of the License, or any later version.""": ["AGPL-3.0"],
        "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT-0)\nint x;": ["GPL-2.0", "MIT-0"],
        "SPDX-License-Identifier: EUPL-1.2.": ["EUPL-1.2"],
        "the GNU project chose a general public license": [],
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = rows_of(license_scan.find_licenses(frame, license_scan.TEMPLATES))
    assert [sorted(f["license"] for f in got[i][0]) for i in range(len(cases))] == list(cases.values())


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    draw = random.Random(8)
    texts = ["y" * draw.randint(1, 500) for _ in range(1500)] + ["hot text"] * 900 + [None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(frame, 4).collect()
    size, slots, places = Counter(), {}, {}
    for r in rows:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        places.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert len(rows) == len(texts) and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for text, shards in places.items() if text != "hot text")
    assert sharding.assign_shards(empty(docs), 4).count() == 0


def test_shards_are_even_when_many_tasks_pack_a_hot_text(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_GROUPS", 100)
    draw = random.Random(8)
    texts = [f"{i} " + "y" * draw.randint(1, 100) for i in range(3000)] + ["a hot text " * 9] * 1000
    size = Counter()
    for r in sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect():
        size[r["shard"]] += r["size"]
    assert len(size) == 8 and max(size.values()) < 1.05 * min(size.values())


def test_words_that_sums_of_powers_confuse_have_hashes_of_their_own():
    """Two words of equal letters, in the order of a Thue-Morse sequence and its mirror, collide in any polynomial hash modulo 2**64."""
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048)).encode()
    two = one.translate(bytes.maketrans(b"ab", b"ba"))
    data = np.frombuffer(one + two + one, np.uint8)
    first, second, third = span_hashes(data, np.array([0, 2048, 4096]), np.array([2048, 4096, 6144]))
    assert first == third != second


def test_documents_of_one_template_do_not_meet(spark):
    """80 shared words and 20 of their own: no links, and no more comparisons for each document when there are more documents."""
    def meetings(n):
        texts = [(i, " ".join([*(f"shared{k}" for k in range(80)), *(f"own{i}x{k}" for k in range(20))])) for i in range(n)]
        shingles = [(i, len(set(s)), s) for i, t in texts for s in [[hash(tuple(t.split()[k:k + 5])) for k in range(96)]]]
        postings = near_duplicates._postings(spark.createDataFrame(shingles, "node long, n_shingles long, shingles array<long>"))
        alone = postings.select("node", F.col("node").alias("component")).distinct()
        return near_duplicates._meetings(postings, alone).count()

    assert meetings(60) <= 2 * meetings(30)


def test_numbers_that_are_not_cards_stay(spark):
    texts = ["ISBN 9780306406157", "at 1700000000000 ms", "order 1234567890123456"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in pseudonyms.pseudonymize(frame, "key").orderBy("doc_id").collect()] == texts
    card = spark.createDataFrame([(1, "4111111111111111")], "doc_id long, text string")  # a well-known test number
    moved = pseudonyms.pseudonymize(card, "key")
    assert moved.where("text != '4111111111111111' and luhn_check(text)").count() == 1


def test_spellings_of_one_phone_number_or_address_stay_linked(spark):
    # Made up for the test.
    texts = ["+4915112345678", "+49 151 12345678", "+49 (0)151 12345678", "0151 12345678",
             "2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8a2e:0370:7334", "2001:db8::8a2e:370:7335", "Foo::Bar 12:30:45 a::b 2001:db8:::1"]
    frame = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(texts)], "doc_id long, text string")
    got = [r["text"][4:-4] for r in pseudonyms.pseudonymize(frame, "key").orderBy("doc_id").collect()]
    national = [re.sub("[^0-9]", "", re.sub(r"^(\+49( \(0\))?|0)", "", g)) for g in got[:4]]
    assert len(set(national)) == 1 and national[0] != "15112345678"
    assert got[4] == got[5] != got[6] and re.fullmatch("2001(:[0-9a-f]{4}){7}", got[4]) and "0db8" not in got[4]
    assert got[7] == texts[7]


def test_common_license_wordings(spark):
    cases = {
        "licensed under the terms of the MIT license": ["MIT"], "Distributed under the MIT License.": ["MIT"], "MIT License\n\nCopyright (c) 2020 A": ["MIT"],
        "Licensed under the Apache 2.0 license": ["Apache-2.0"], "released under the GPLv3": ["GPL-3.0"], "under the LGPLv2.1": ["LGPL-2.1"],
        "Released under the BSD 3-Clause License": ["BSD-3-Clause"], "https://creativecommons.org/licenses/by-sa/4.0/": ["CC-BY-SA-4.0"],
        "SPDX-License-Identifier: " + " OR ".join(["MIT"] * 300 + ["ISC"]): ["ISC", "MIT"], "we like the MIT and licenses": [],
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = rows_of(license_scan.find_licenses(frame, license_scan.TEMPLATES))
    assert [sorted(f["license"] for f in got[i][0]) for i in range(len(cases))] == list(cases.values())
