"""Rewrite rule definition, validation and the default rule chain."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache
from typing import Any, NamedTuple

USABLE = "usable"

# Size of the per-process compiled pattern cache. Streams often share rules.
CACHED_PATTERNS = 8192


class Rule(NamedTuple):
    """A regular expression and its replacement, both in Python ``re`` syntax."""

    name: str
    pattern: str
    replacement: str
    flags: int = 0
    position: int = 0

    @classmethod
    def from_stored(cls, record: Mapping[str, Any] | None, position: int = 0) -> Rule:
        """Deserialize a stored rule. Handwritten rules use ``name``, mined rules ``rule_name``."""
        get_field = (record or {}).get
        name = (
            get_field("rule_name") if get_field("name") is None else get_field("name")
        )
        return cls(
            name,
            get_field("pattern"),
            get_field("replacement"),
            get_field("flags") or 0,
            position,
        )

    def verdict(self) -> str:
        """Return the status: ``usable``, ``incomplete``, ``bad_pattern`` or ``bad_replacement``."""
        if None in (self.name, self.pattern, self.replacement) or not isinstance(
            self.flags, int
        ):
            return "incomplete"
        regex = try_compile(self.pattern, self.flags)
        if regex is None:
            return "bad_pattern"
        try:
            regex.sub(self.replacement, "")
        except (re.error, IndexError):
            return "bad_replacement"
        return USABLE

    def checked(self) -> Rule:
        """Return this rule, or raise ValueError if it is not usable."""
        verdict = self.verdict()
        if verdict != USABLE:
            raise ValueError(f"Rule {self.name!r} cannot be used: {verdict}")
        return self


@lru_cache(CACHED_PATTERNS)
def try_compile(pattern: str, flags: int) -> re.Pattern | None:
    try:
        return re.compile(pattern, flags)
    except (re.error, ValueError, OverflowError, RecursionError):
        return None


# The default base rules as (name, pattern, replacement[, flags]). Stored fingerprints depend on
# their exact text and order: specific formats are masked before general rules can split them.
_DEFAULTS = (
    ("VPC_FLOW_RAWMSG", r'"rawmsg"\s*:\s*"[^"]+"', '"rawmsg":"<VPC-FLOW-RECORD>"'),
    (
        "ISO8601_TIMESTAMP",
        r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}[.,]\d{3,6}(?:[-+]\d{2}:\d{2}|Z)?",
        "<TIMESTAMP>",
    ),
    ("UUID", r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", "<UUID>"),
    ("IPv4", r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b", "<IPv4>"),
    ("ENI_ID", r"\beni-[0-9a-f]{8,17}\b", "<ENI-ID>"),
    ("EPOCH_TIMESTAMP", r"\b1[6-9]\d{8,11}\b", "<EPOCH>"),
    ("AWS_ACCOUNT_ID", r"\b[0-9]{12}\b", "<AWS-ACCOUNT>"),
    ("SID", r"S-1-[0-9\-]{15,}", "<SID>"),
    ("HEX_CODE", r"\b0x[0-9a-fA-F]{4,}\b", "<HEX>"),
    ("PORT_NUMBER", r"""((?:src|dst)?port)(['"\s:=]*)(\d{4,5})\b""", r"\1\2<PORT>"),
    (
        "THREAD_ID",
        r"""(ThreadId|threadid)(['"\s:=]+)([0-9A-F]{4})\b""",
        r"\1\2<THREAD>",
    ),
    (
        "TRACE_ID",
        r"""(trace_id|correlation_id)(['"\s:=]+)([0-9a-f\-]{30,50})""",
        r"\1\2<TRACE-ID>",
    ),
    ("WIN_PATH", r'[A-Z]:\\[^\s"]+', "<WIN-PATH>"),
    ("LINUX_PATH", r'/(?:var|opt|usr|tmp)/[^\s"]+', "<LINUX-PATH>"),
    ("LARGE_NUMBER", r"\b[0-9]{5,10}\b", "<NUM>"),
    ("JSON_QUOTED_NUMBER", r'(":\s*")(\d{1,4})(")', r"\1<NUM>\3"),
    ("JSON_UNQUOTED_NUMBER", r'(":\s*)(\d+)(?=[,}\s\]])', r"\1<NUM>"),
    ("AADSTS_CODE", r"\bAADSTS\d{4,}\b", "AADSTS<CODE>"),
    (
        "DNS_QUESTION_NAME",
        r'("QuestionName"\s*:\s*")[^"]+(")',
        r"\1<HOSTNAME>\2",
        re.I.value,
    ),
    (
        "HEX_PACKET_ID",
        r'("(?:InternalPacketIdentifier|Xid|FlagsHex|ProviderGuid|Keywords)"\s*:\s*["{]?)'
        r'([0-9a-fA-F\-]{4,})(["}\s,])',
        r"\1<HEX-ID>\3",
        re.I.value,
    ),
    ("DNS_INFOMSG", r'"infomsg"\s*:\s*"[^"]+"', '"infomsg":"<DNS-MSG>"', re.I.value),
    ("FLOAT_VALUE", r"\b\d+\.\d{3,}\b", "<FLOAT>"),
    (
        "FQDN",
        r"\b(?:[a-z0-9](?:[a-z0-9\-]{0,61}[a-z0-9])?\.)+"
        r"(?:com|org|net|io|bz|ca|local|gov|edu|uk|gz|co)\b",
        "<FQDN>",
        re.I.value,
    ),
    (
        "AGENT_VERSION",
        r'"(?:NXLogVersion|agentversion|NXLogConfVer)"\s*:\s*"[^"]+"',
        '"<agent-key>":"<VERSION>"',
        re.I.value,
    ),
)

DEFAULT_RULES = tuple(
    Rule(*fields, position=index) for index, fields in enumerate(_DEFAULTS)
)

# Candidate rule evaluated by rule previews and state migrations. Not part of the default chain.
HEX_TOKEN_RULE = Rule("HEX_TOKEN", r"\b[0-9a-f]{8,}\b", "<HEX-TOKEN>")
