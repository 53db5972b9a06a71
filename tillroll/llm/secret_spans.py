"""Secrets in texts, with weak candidates linked into multipart credentials.

Some parts are secrets by their form alone: assigned values, access key
identifiers and long hexadecimal strings. Others are weak: a login name, a short
assigned value, a mixed token or an endpoint means little alone. Within a scope
(text without an empty line), weak parts are joined with the parts within
``REACH`` characters, and reported only where the complementary parts occur.
The join is a sweep over each text's sorted parts, so it needs no shuffle and
never forms pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import located, running

#: Patterns that are secrets by themselves, in the order in which kinds are listed.
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
LEAST_VALUE = 12
#: Weak parts: login names, endpoints, and tokens that mix cases and digits.
LOGIN = r"""(?i:\b(?:user(?:name|_id)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}"""
ENDPOINT = r"""(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+"""
TOKEN = (r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}={0,2}"
         r"(?![A-Za-z0-9+/_=-])")
WEAK = ("login", "short", "mixed", "endpoint")
KINDS = (*BASE, *WEAK, "break")
#: Characters between parts of one credential.
REACH = 200

_SPAN = "struct<start:int,kind:int,end:int>"
_FAR = 2_000_000_000


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                 s["end"].alias("end")))


def _is(part: Column, *kinds: str) -> Column:
    return part["kind"].isin([KINDS.index(kind) for kind in kinds])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``base`` and ``linked``: arrays of ``start, kind, end`` sorted by start.

    ``kind`` is a place in ``KINDS``; places count code points, the end exclusive.
    ``base`` has the strong parts, ``linked`` the weak ones that complete a credential:
    a login near a secret, a secret near a login or access key, an endpoint near
    both. A null text has none. Columns named ``base`` or ``linked`` are replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "base", "linked")]
    found = docs.select(*rest, F.coalesce("text", F.lit("")).alias("__text"))
    patterns = {**BASE, "login": LOGIN}
    found = found.select("*", *[F.regexp_extract_all("__text", F.lit(p), F.lit(0)).alias(f"__{kind}")
                                for kind, p in patterns.items()])
    found = found.select(*rest, "__text", "__assign",
                         *[located(F.col("__text"), p, F.col(f"__{kind}")).alias(f"__{kind}_at") for kind, p in patterns.items()])
    # Assigned values below the base length are weak secrets.
    valued = F.zip_with("__assign_at", "__assign", lambda at, match: F.struct(
        at["start"].alias("start"), at["end"].alias("end"), F.length(F.regexp_extract(match, ASSIGN, 2)).alias("size")))
    found = found.select(*rest, "__text", valued.alias("__assigned"), "__access_at", "__hex_at", "__login_at")
    strong = F.filter("__assigned", lambda s: s["size"] >= LEAST_VALUE)
    short = F.filter("__assigned", lambda s: (s["size"] < LEAST_VALUE) & (s["size"] >= 4))
    base = F.concat(_of_kind(strong, "assign"), _of_kind(F.col("__access_at"), "access"), _of_kind(F.col("__hex_at"), "hex"))
    found = found.select(*rest, "__text", F.array_sort(base).alias("base"), _of_kind(short, "short").alias("__short"),
                         _of_kind(F.col("__login_at"), "login").alias("__login"))
    # No credential without an identifier, so the other patterns run only on texts that have one.
    named = (F.size("__login") > 0) | F.exists("base", lambda s: _is(s, "access"))
    more = {"mixed": TOKEN, "endpoint": ENDPOINT, "break": r"\n[ \t\r]*\n"}
    found = found.select(*rest, "base", "__short", "__login", "__text", *[
        F.when(named, F.regexp_extract_all("__text", F.lit(p), F.lit(0))).alias(f"__{kind}") for kind, p in more.items()])
    others = [_of_kind(located(F.col("__text"), p, F.col(f"__{kind}")), kind) for kind, p in more.items()]
    parts = F.when(F.col("__mixed").isNotNull(), F.array_sort(F.concat("base", "__short", "__login", *others)))
    found = found.select(*rest, "base", F.coalesce(parts, F.array().cast(f"array<{_SPAN}>")).alias("__parts"))
    return found.select(*rest, "base", F.when(F.exists("__parts", lambda p: _is(p, *WEAK)), _linked(F.col("__parts")))
                        .otherwise(F.array().cast(f"array<{_SPAN}>")).alias("linked"))


def _linked(parts: Column) -> Column:
    """The weak parts whose complements lie within reach and in the same scope."""
    roles = {"login": ("access", "login"), "secret": ("assign", "hex", "short", "mixed"), "edge": ("break",), "base": tuple(BASE)}
    kind = "struct<" + ",".join(f"{role}:int" for role in roles) + ">"

    def nearest(ordered: Column, place: str, none: int, pick) -> Column:
        marks = F.transform(ordered, lambda p: F.struct(*[
            F.when(_is(p, *kinds), p[place]).otherwise(none).alias(role)
            for role, kinds in roles.items()]))
        return running(marks, kind, lambda a, b: F.struct(*[pick(a[role], b[role]).alias(role) for role in roles]))

    before = nearest(parts, "end", -_FAR, F.greatest)
    after = F.reverse(nearest(F.reverse(parts), "start", _FAR, F.least))
    joined = F.zip_with(F.zip_with(parts, before, lambda p, b: F.struct(p.alias("part"), b.alias("before"))), after,
                        lambda x, a: F.struct(x["part"].alias("part"), x["before"].alias("before"), a.alias("after")))

    def near(x: Column, role: str) -> Column:
        back, ahead = x["before"], x["after"]
        return (((back[role] > back["edge"]) & (back[role] >= x["part"]["start"] - REACH))
                | ((ahead[role] < ahead["edge"]) & (ahead[role] <= x["part"]["end"] + REACH)))

    def complete(x: Column) -> Column:
        part = x["part"]
        apart = (x["before"]["base"] <= part["start"]) & (x["after"]["base"] >= part["end"])
        return ((_is(part, "login") & near(x, "secret")) | (_is(part, "short", "mixed") & apart & near(x, "login"))
                | (_is(part, "endpoint") & near(x, "login") & near(x, "secret")))

    return F.transform(F.filter(joined, complete), lambda x: x["part"])


def of_kind(spans: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(spans, lambda s: _is(s, kind))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")
