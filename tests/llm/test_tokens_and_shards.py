"""Byte-level BPE against the tokenizer library, shards, URL verdicts and licences. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from quillstat.llm.balanced_shards import assign_shards, write_shards
from quillstat.llm.byte_bpe import SPLIT_PATTERN, codec, encode_decode, read_ranks
from quillstat.llm.licences import KEYWORDS, SENTENCES, scan_licences
from quillstat.llm.queries import ranks_path
from quillstat.llm.url_filter import calibrated_threshold, judge_urls


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path()), special_tokens={})


def test_bpe_equals_library(library):
    rng = random.Random(5)
    signs = "  \n\t\r ab'streé 　あ😀1².!-"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(80))) for _ in range(3000)]
    texts += [None, "", " ", "\n\n", "it's we'll I'd 's''s", "a" * 5000, "ab" * 100, "<|endoftext|>", "x   y"]
    with open(ranks_path(), "rb") as file:
        ids, decoded, counts = codec(file.read()).encode(pa.array(texts, pa.string()))
    for text, own, back, n in zip(texts, ids.to_pylist(), decoded.to_pylist(), counts, strict=True):
        want = library.encode_ordinary(text or "")
        assert np.frombuffer(own, "<u4").tolist() == want and n == len(want)
        assert back == (text or "").encode()


def test_bpe_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(None, "Hello there", 1), (2, None, 2)], "doc_id long, text string, n_tokens int")
    rows = encode_decode(docs, ranks_path()).collect()
    assert {r["_n_tokens"] for r in rows} == {0, 2}
    assert {bytes(r["decoded"]) for r in rows} == {b"Hello there", b""}
    assert encode_decode(docs.limit(0), ranks_path()).count() == 0


def test_shards_are_contiguous_and_even(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i // 2 if i < 20 else i, "é" * rng.randrange(50)) for i in range(500)] + [(None, None), (7, "x"), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = assign_shards(docs, 8).collect()
    assert len(got) == len(rows)
    assert sorted((r["id"] is not None, r["id"] or 0, r["size"]) for r in got) == sorted(
        (i is not None, i or 0, len((t or "").encode()) + 16) for i, t in rows
    )
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * (16 + 100)
    for s in range(8):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    last = [max(r["id"] or -1 for r in got if r["shard"] == s) for s in range(8)]
    assert last == sorted(last)
    assert assign_shards(docs.limit(0), 8).count() == 0
    write_shards(docs, str(tmp_path / "out"), 8)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_url_rules_and_model(spark):
    good = [f"https://site{i}.example.org/wiki/page{i}" for i in range(60)]
    bad = [f"http://win{i}.example.com/casino/bonus{i}" for i in range(60)]
    odd = ["HTTPS://WWW.Example.ORG/x?y#z", None, "", "no scheme", "http://example.org", "http://notexample.org/a"]
    new = ["https://other.example.net/wiki/page9", "http://win9.example.net/casino/bonus3"]
    urls = good + bad + odd + new
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in judge_urls(pages, accept=["example.org/"], block=["example.com/", "example.org/x"]).collect()}
    assert len(got) == len(urls)
    assert all(got[i]["verdict"] == "allow" and got[i]["rule"] == "example.org/" for i in range(60))
    assert all(got[i]["verdict"] == "block" for i in range(60, 120))
    first = got[120]
    assert (first["host"], first["path"], first["rule"], first["verdict"]) == ("www.example.org", "/x", "example.org/x", "block")
    assert [(got[i]["host"], got[i]["path"]) for i in (121, 122, 123, 124)] == [("", "")] * 3 + [("example.org", "")]
    assert got[121]["verdict"] == got[122]["verdict"] == "block"
    assert got[124]["rule"] is None and got[125]["rule"] is None
    assert [got[i]["verdict"] for i in (126, 127)] == ["allow", "block"]
    assert judge_urls(pages.limit(0), ["org/"], []).count() == 0


def test_threshold():
    assert calibrated_threshold([]) == 0
    assert calibrated_threshold([(-3, 0, 5), (-2, 1, 4), (1, 6, 0)]) == 0


# The notices that files carry under each licence, wrapped as usual.
HEADERS = {
    "Apache-2.0": """Copyright 2020 Someone

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def test_licence_headers(spark):
    docs = spark.createDataFrame(list(HEADERS.items()), "name string, text string")
    assert {r["name"]: r["licences"] for r in scan_licences(docs, "name").collect()} == {n: [n] for n in HEADERS}
    assert scan_licences(docs.limit(0), "name").count() == 0


def test_licences(spark):
    assert all(any(k in text.lower() for k in KEYWORDS) for text in SENTENCES.values())
    wrapped = "x\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
    wrapped += "the following conditions are met:\n\n" + SENTENCES["bsd-endorse"] + "."
    texts = {
        1: "Words.\nReleased under the MIT License.\nMore.",
        2: SENTENCES["mit-notice"] + ". " + SENTENCES["mit-grant"] + ".",  # the wrong order is no licence
        3: SENTENCES["mit-grant"] + ": " + SENTENCES["mit-notice"] + ".",
        4: None,
        5: "",
        6: "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.",
        7: wrapped,
        8: wrapped + "\n\nOther parts\nReleased under the MIT License\nby us",
    }
    rows = scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    got = {r["doc_id"]: r["licences"] for r in rows}
    assert got == {1: ["MIT"], 2: [], 3: ["MIT"], 4: [], 5: [], 6: ["CC-BY-NC-4.0"], 7: ["BSD-3-Clause"], 8: ["BSD-3-Clause", "MIT"]}


