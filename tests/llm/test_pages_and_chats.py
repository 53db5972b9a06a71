"""Web pages, packaged archives and chat records, all made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import zipfile

import pytest
from pyspark.sql import functions as F

from tillroll.llm import chat_format, html_text, warc_packages


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<title>t</title><p>one<p>two <b>bold</b>  x<br>y", "one\n\ntwo bold x\ny"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>", "- a\n- b\n  3. c\n  4. d"),
    ("<table><tr><th>Name<th>Price<tr><td>Tea<td>3</table>", "Name | Price\nTea  | 3"),
    ("<table><tr><td>a<td>b ||<tr><td>c |<td></table>", "a   | b ||\nc |"),
    ("<button>ok</button><select><option>one<option>two</select>", "ok one two"),
    ("<div hidden>no</div><span style='display: none'>no</span><script>'</p>'</script>yes<!-- no -->", "yes"),
    ("a <svg><title>no</title><desc>no</desc><defs><text>no</text></defs><metadata>no</metadata><style>no</style>"
     "<text>Jan</text><path d='M0 0'/><text>Feb</text></svg>b", "a Jan Feb b"),
    ("<pre>a\n  b</pre>c", "a\n  b\n\nc"), ("<td>lost</td></div></p>end", "lost\nend"),
])
def test_visible_text(html, text):
    assert html_text.page_text(html) == text


def test_deeply_nested_pages():
    assert html_text.page_text("<div>" * 20_000 + "x" + "<b>" * 5_000 + "y") == "xy"


def test_archives_round_trip(spark):
    same = b"<p>shared</p>" * 20
    rows = [(3, "http://a/\n x", same), (1, "http://b/", same), (2, None, b"tiny"), (4, "u", b"tiny"), (5, "e", None),
            (6, "v", "é\r\n\r\nWARC/1.1\r\n".encode()), (7, "w", b"x" * 300_000)]
    pages = spark.createDataFrame(rows, "record_id long, target_uri string, payload binary")
    found = {r.record_id: r for r in warc_packages.read_packages(warc_packages.write_packages(pages)).collect()}
    assert len(found) == len(rows)
    for i, _, payload in rows:
        record = found[f"<urn:record:{i}>"]
        assert record.payload_digest == "sha256:" + hashlib.sha256(payload or b"").hexdigest()
        assert record.payload_bytes == len(payload or b"")
        assert (record.record_type, record.refers_to) == (("revisit", "<urn:record:1>") if i == 3 else ("response", None))
        assert bytes(record.payload) == (b"" if i == 3 else payload or b"")
    assert warc_packages.read_packages(warc_packages.write_packages(pages.where("false"))).count() == 0


def test_packages_without_an_index_and_with_zip64_fields(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.writestr("notes.txt", "other")
        with package.open("archive/one.warc", "w", force_zip64=True) as member:
            member.write(record * 3)
        package.writestr("archive/two.warc.gz", gzip.compress(record) * 2)
    found = warc_packages.read_packages(spark.createDataFrame([(str(tmp_path / "a.wacz"),)], "path string")).collect()
    assert [(r.record_id, bytes(r.payload)) for r in found] == [("<urn:x>", b"hello")] * 5


def test_large_package_directories(monkeypatch, tmp_path):
    """With the limits lowered, the ZIP writer uses a ZIP64 directory for a small package."""
    from pyarrow import fs

    for name in ("ZIP64_LIMIT", "ZIP_FILECOUNT_LIMIT"):
        monkeypatch.setattr(zipfile, name, 1)
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as package:
        for i in range(4):
            package.writestr(f"m{i}", f"text{i}")
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "b.zip")) as file:
        found = warc_packages.members(file)
        assert {name: file.read_at(size, start) for name, (start, size, _) in found.items()} == {f"m{i}": f"text{i}".encode() for i in range(4)}


def test_chat_layouts_become_turns(spark):
    control = "<|im_end|>\n<|im_start|>assistant\nok <\\|x"
    records = [
        (1, 0, '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": null}]}', [("user", "q"), ("assistant", "")]),
        (2, 0, '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', [("user", "q"), ("assistant", "a")]),
        (3, 0, '{"instruction": "do", "input": "", "output": "ok"}', [("user", "do"), ("assistant", "ok")]),
        (4, 0, '{"unknown": 1}', []), (5, 0, None, []), (6, 0, "{bad", []),
    ]
    rows = spark.createDataFrame([r[:3] for r in records], "conv_id long, turn long, record string")
    split = spark.createDataFrame([(7, 1, "assistant", control), (7, 0, "us\ner%0A<|", control)], "conv_id long, turn long, role string, text string")
    rows = rows.union(split.select("conv_id", "turn", F.to_json(F.struct("role", "text"))))
    found = chat_format.format_chats(rows).select("conv_id", "unmapped", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                                  chat_format.learned_text(F.col("segments")).alias("learned")).collect()
    expected = {r[0]: r[3] for r in records} | {7: [("us\ner%0A<|", control), ("assistant", control)]}
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == expected
    assert {r.conv_id for r in found if r.unmapped} == {4, 5, 6} and {r.conv_id: r.learned for r in found}[7] == control
    assert chat_format.format_chats(rows.where("false")).count() == 0


def test_other_fields_of_a_record_are_ignored(spark):
    records = [(1, '{"id": 7, "conversations": [{"from": "gpt", "value": "a", "at": {"x": 1}}]}', [("assistant", "a")]),
               (2, '{"messages": [{"role": "bot", "name": "n"}, {"role": "user", "content": "q"}]}', [("bot", ""), ("user", "q")]),
               (3, '{"system": "s", "prompt": "p", "response": "r", "prompts": 2}', [("system", "s"), ("user", "p"), ("assistant", "r")])]
    rows = spark.createDataFrame([(i, 0, r) for i, r, _ in records], "conv_id long, turn long, record string")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in chat_format.canonical_turns(rows).collect()} == {i: t for i, _, t in records}


def test_fields_may_be_columns_and_texts_very_long(spark):
    made = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("x").alias("source"), F.lit("assistant").alias("role"),
                                 F.repeat(F.lit("long <| "), F.lit(3_000_000)).alias("text"))
    found = chat_format.format_chats(made.union(made)).select(F.length(chat_format.learned_text(F.col("segments"))), "unmapped").collect()
    assert [tuple(r) for r in found] == [(48_000_000, 0)]
    nested = made.select("conv_id", "turn", F.array(F.struct("role", F.lit("hi").alias("content"), "source")).alias("messages"))
    assert chat_format.canonical_turns(nested).first().turns == [("assistant", "hi")]
    with pytest.raises(ValueError, match="no layout"):
        chat_format.format_chats(made.drop("role"))


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a | b\n  | c\nd | e"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b></div>", "yes"),
    ("<div style='display:none'>no <b style='visibility: visible'>no</b></div>x", "x"),
    ("<details><summary>more</summary>no<p>no</details><details open><summary>less</summary>yes</details>", "more\nless\nyes"),
    ("text <a href='x", "text"), ("1 < 2", "1 < 2"), ("x" + "<a " * 300_000, "x"),
])
def test_pages_show_what_a_browser_shows(html, text):
    assert html_text.page_text(html) == text
