"""Derivatives of archived web responses, as WARC records.

Each response gives a ``metadata`` record with its title, language and links,
and a ``conversion`` record with its plain text.  Both name the response they
come from and carry over its address and date; their digests are SHA-1 in base
32, as web archives write them.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

BLOCKS = set("address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th tr ul".split())
HIDDEN = {"script", "style", "template", "noscript", "title"}
CONTENT = StructType([
    StructField("title", StringType()), StructField("language", StringType()), StructField("links", ArrayType(StringType())), StructField("text", StringType())])


class Page(HTMLParser):
    """A page's title, language, links and visible text, one line per block."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.language, self.links, self.hidden = "", {}, []
        self.parts: list[str] = []
        self.title_parts: list[str] = []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values = dict(reversed(attrs))  # the first of repeated attributes counts
        if tag == "html":
            self.language = self.language or values.get("lang") or ""
        elif tag == "a" and (link := (values.get("href") or "").strip()) and not link.startswith("#"):
            self.links[link] = None
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in BLOCKS and not self.hidden:
            self.parts.append("\n")

    def parse_html_declaration(self, i: int) -> int:
        """Skip declarations, also malformed ones, up to their closing mark."""
        if self.rawdata[i : i + 4] == "<!--":
            return self.parse_comment(i)
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        elif tag in BLOCKS and not self.hidden:
            self.parts.append("\n")

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data.replace("\n", " "))
        elif self.hidden == ["title"]:
            self.title_parts.append(data)

    def content(self) -> tuple[str, str, list[str], str]:
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        return " ".join("".join(self.title_parts).split()), self.language, list(self.links), "\n".join(filter(None, lines))


@pandas_udf(CONTENT)
def page_content(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """What :class:`Page` finds in each page."""
    for some in pages:
        yield pd.DataFrame([Page(page).content() for page in some], columns=["title", "language", "links", "text"])


def digest(content: Column) -> Column:
    """``sha1:`` and the SHA-1 in base 32; five hex digits become four letters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(content), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def _record_id(source: Column, kind: str) -> Column:
    """The same identifier whenever the same response is converted again."""
    h = F.md5(F.concat_ws("|", source, F.lit(kind)))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records per response: ``metadata`` and ``conversion``.

    ``responses`` has record_id, target_uri, date (text), http_headers and
    payload; further columns are carried over.  Result columns: those, without
    the payload, and warc_type, warc_record_id, refers_to, content_type,
    source_digest (of the payload), block_digest, content_length and block.  A
    null payload counts as an empty page; null headers stay null.  Input columns with the
    name of a result column are replaced.
    """
    page = F.coalesce("payload", F.lit(""))
    headers = F.coalesce("http_headers", F.lit(""))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    lines = F.array(
        field("title", F.col("_page.title")), field("language", F.col("_page.language")),
        field("source-content-type", F.regexp_extract(headers, r"(?im)^content-type:\s*([^\r\n]*)", 1)),
        field("source-digest", F.col("source_digest")), field("conversion", _record_id(F.col("record_id"), "conversion")),
    )
    sent = F.transform(F.array_remove(F.split(headers, r"[\r\n]+"), ""), lambda x: field("source-header", x))
    about = F.concat(F.array_join(F.concat(lines, sent, F.transform("_page.links", lambda x: field("outlink", x))), "\r\n"), F.lit("\r\n"))

    def record(kind: str, content_type: str, block: Column) -> Column:
        return F.struct(F.lit(kind).alias("warc_type"), _record_id(F.col("record_id"), kind).alias("warc_record_id"),
                        F.lit(content_type).alias("content_type"), block.alias("block"))

    records = F.array(record("metadata", "application/warc-fields", about), record("conversion", "text/plain; charset=utf-8", F.col("_page.text")))
    read = responses.withColumns({"refers_to": F.col("record_id"), "source_digest": digest(page), "_page": page_content(page)})
    rows = read.withColumn("_record", F.explode(records)).drop("payload", "_page")
    parts = {name: F.col(f"_record.{name}") for name in ("warc_type", "warc_record_id", "content_type", "block")}
    return rows.withColumns(parts).drop("_record").withColumns({"block_digest": digest(F.col("block")), "content_length": F.octet_length("block")})


def serialized(records: DataFrame) -> DataFrame:
    """The records with ``record``: the whole WARC 1.1 record, ready to be written one after the other.

    Both kinds name the digest of the source's payload; its HTTP headers are in the metadata record.
    """
    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"))

    headers = F.array_join(F.array(
        F.lit("WARC/1.1"), header("WARC-Type", F.col("warc_type")), header("WARC-Record-ID", F.col("warc_record_id")),
        header("WARC-Refers-To", F.col("refers_to")), header("WARC-Target-URI", F.col("target_uri")), header("WARC-Date", F.col("date")), header("X-Source-Payload-Digest", F.col("source_digest")),
        header("WARC-Block-Digest", F.col("block_digest")), header("Content-Type", F.col("content_type")), header("Content-Length", F.col("content_length")),
    ), "\r\n")
    return records.withColumn("record", F.concat(headers, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r\n")))
