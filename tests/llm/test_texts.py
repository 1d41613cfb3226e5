import base64
import hashlib
import os

from pyspark.sql import functions as F

from churnwise.llm import byte_bpe, language_id, licenses, packing, personal_data, quality, warc


def test_language_of_held_out_texts(spark, odd_docs, no_docs, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    dictionaries = language_id.learn_dictionaries(docs.where("doc_id % 4 != 2"))
    held = docs.where("doc_id % 4 = 2 and length(text) > 100").select("lang", language_id.identify(F.col("text"), dictionaries).alias("found"))
    assert held.where("lang = found.lang").count() >= 0.97 * held.count()
    odd = odd_docs.select("doc_id", language_id.identify(F.col("text"), dictionaries).alias("found")).where("doc_id in (1, 2, 8)")
    assert {(r.found.lang, r.found.accepted) for r in odd.collect()} == {("und", False)}
    assert language_id.learn_dictionaries(no_docs) == {}
    assert language_id.keep_identified(odd_docs, {}).count() == 0


def test_byte_tokens_round_trip(odd_docs, no_docs, tokenizers_folder):
    file = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    encoded = byte_bpe.encode(odd_docs, file)
    texts = sorted(r.text for r in byte_bpe.decode(encoded, file).collect())
    assert texts == sorted(r.text or "" for r in odd_docs.collect())
    emoji = encoded.where("doc_id = 9").first()
    assert emoji.starts == sorted(emoji.starts) and len(set(emoji.starts)) < len(emoji.starts)
    cut = byte_bpe.decode(encoded.where("doc_id = 9").select("doc_id", F.slice("ids", 1, 2).alias("ids")), file).first()
    assert cut.text.startswith("é") and cut.text.endswith("�")
    assert byte_bpe.encode(no_docs, file).count() == 0


def test_packing_is_gapless_and_tight(odd_docs, no_docs, tokenizers_folder):
    file = os.path.join(tokenizers_folder, "word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(odd_docs, file, sequence_tokens=64), sequence_tokens=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) == -(-sum(r.length for r in rows) // 64)
    assert packing.pack(packing.token_pieces(no_docs, file)).count() == 0


def test_personal_data_is_found_and_masked(spark, no_docs):
    # Numbers and addresses are made up for the test.
    texts = ["é write to a.b@example.org, or call +1 (555) 010-4567", "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "host 10.0.0.300 and 10.0.0.30",
             "iban DE89 3704 0044 0532 0130 00", "123-45-6789", "ssn 123-45-6789", None, "a" * 100_000, "a.b@" + "c." * 20_000 + "d"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[0] == [("email", 11, 26), ("phone", 36, 53)] and found[1] == [("card", 5, 24)] and found[2] == [("ip", 20, 29)]
    assert [k for k, _, _ in found[3]] == ["iban"] and found[4] == [] and [k for k, _, _ in found[5]] == ["ssn"] and found[6] == found[7] == []
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0].text == "é write to <email>, or call <phone>" and masked[6].text is None and masked[0].spans == "x"
    assert personal_data.mask_personal_data(no_docs).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Sample numbers as banks print them in examples.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "PL61109010140000071219812874", "DE89 3704 0044 0532 0130 00"]
    docs = spark.createDataFrame([(i, f"{n} BIC {n} {numbers[0]}") for i, n in enumerate(numbers)], "doc_id long, text string")
    assert {r.text for r in personal_data.mask_personal_data(docs).collect()} == {"<iban> BIC <iban> <iban>"}


def test_a_label_counts_for_its_whole_list(spark):
    # Numbers are made up for the test.
    listed = ", ".join(f"123-45-{n}" for n in range(6701, 6709))
    far = " and much later in the same text there is " + "one more number: "
    texts = [f"SSN {listed}", f"{listed} (social security)", f"SSN 123-45-6789{far}123-45-6789", f"123-45-6789{far}123-45-6789 SSN", listed]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(docs).collect()} == {0: 8, 1: 8, 2: 1, 3: 1, 4: 0}


def test_archives_read_back(spark, tmp_path):
    pages = [(3, "u", "<p>é</p>"), (1, "u\r\nx", "<p>é</p>"), (2, None, None), (7, "v", ""), (None, "w", "<p>é</p>"), (5, "z", "\r\n\r\nWARC/1.1")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"{tmp_path}/archive"
    manifest = warc.write_warc(warc.page_records(table), folder, roll_bytes=200)
    assert manifest.agg(F.sum("records")).first()[0] == 6
    found = warc.read_warc(manifest, folder).withColumn("page_id", warc.page_id(F.col("record_id"))).collect()
    html = {str(i) if i else None: (h or "").encode() for i, _, h in pages}
    for r in found:
        data = html[r.page_id]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and r.payload_bytes == len(data)
        assert r.payload == (None if r.record_type == "revisit" else data)
    assert sorted(str(r.page_id) for r in found if r.record_type == "revisit") == ["3", "7", "None"]
    assert warc.read_warc(warc.write_warc(warc.page_records(table.limit(0)), f"{tmp_path}/none"), f"{tmp_path}/none").count() == 0


def test_counts_and_likeness_to_trusted_text(spark, odd_docs, no_docs, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0")
    ratios = quality.log_ratios(quality.feature_counts(docs, trusted))
    judged = quality.judge(quality.assess(docs, ratios)).where("not base_failed").join(labels, "doc_id")
    clean, bad = judged.where("quality = 1 and toxic = 0 and doc_id % 2 = 1"), judged.where("quality = 0")
    assert clean.where("kept").count() == clean.count() and bad.where("kept").count() <= 0.05 * bad.count()
    text = "a b c d e\na b c d e\n \n \n#x a b"
    row = quality.assess(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (13, 14, 1, 1, 10)
    assert quality.assess(odd_docs, ratios).count() == odd_docs.count() and quality.assess(no_docs, ratios).count() == 0
    assert not quality.log_ratios(quality.feature_counts(no_docs, trusted)).any()


def test_notices_are_found_in_any_spelling(spark, odd_docs, no_docs):
    texts = ["é x. RELEASED under\nthe mit license!", "Released under the terms of the MIT License.", None, "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, license int")
    found = {(r.doc_id, r.license): texts[r.doc_id][r.start:r.end] for r in licenses.find_licenses(docs).collect()}
    assert found == {(0, "MIT"): "RELEASED under\nthe mit license", (1, "MIT"): "under the terms of the MIT License", (3, "GPL-3.0"): texts[3][:-1]}
    assert licenses.find_licenses(odd_docs).count() == 0 and licenses.find_licenses(no_docs).count() == 0


def test_sister_licenses_keep_their_names(spark):
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {free.format("General", 2): "GPL-2.0", free.format("General", 3): "GPL-3.0", free.format("Affero General", 3): "AGPL-3.0", free.format("Lesser General", 3): "LGPL-3.0",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "This work is licensed under the GNU General Public License.": "GPL"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()) == list(enumerate(texts.values()))


def test_common_licenses_and_short_notices(spark):
    texts = {"Licensed under the MIT License": "MIT", "(c) 2020 X. All rights reserved.": "All rights reserved", "Licensed under CC BY 4.0.": "CC-BY-4.0", "SPDX-License-Identifier: ISC": "ISC",
             "Released under the BSD 3-Clause License": "BSD", "under the terms of the zlib license": "Zlib", "under the GNU Free Documentation License": "GFDL",
             "the same terms, under the Artistic License 2.0": "Artistic-2.0",
             "This is free and unencumbered software released into the public domain.": "Unlicense", "under the terms of the Eclipse Public License v2.0": "EPL-2.0",
             "subject to the Mozilla Public License Version 1.1 (the \"License\"); under the Mozilla Public License Version 1.1": "MPL-1.1", "under the CC0 1.0 Universal": "CC0-1.0"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()) == list(enumerate(texts.values()))


def test_a_cut_off_notice_is_found_wherever_its_row_stands(spark):
    cut = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions"
    docs = spark.createDataFrame([(1, cut), (2, "other words " * 50), (3, cut)], "doc_id long, text string").coalesce(1)
    assert sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()) == [(1, "BSD"), (3, "BSD")]


def test_long_lists_of_addresses_take_time_in_proportion(spark):
    # Made-up addresses: one text with 100,000 of them.
    lines = [f"user{i}@example.org é" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    spans, = personal_data.find_personal_data(docs).select("spans.start", "spans.end").collect()
    starts = [0]
    for line in lines[:-1]:
        starts.append(starts[-1] + len(line) + 1)
    assert spans.start == starts and spans.end == [s + len(line) - 2 for s, line in zip(starts, lines)]
    assert personal_data.mask_personal_data(docs).first().text == "\n".join(["<email> é"] * len(lines))


def test_a_text_of_many_notices_takes_time_in_proportion(spark):
    line = "All rights reserved.\n"
    docs = spark.createDataFrame([(1, line * 50_000)], "doc_id long, text string")
    found = licenses.find_licenses(docs).select("start").collect()
    assert sorted(r.start for r in found) == list(range(0, len(line) * 50_000, len(line)))
