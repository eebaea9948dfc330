"""DuckDB SQL equivalents of selected corpus queries, over ``documents`` and ``pages``."""

import string

from barmill.llm.settings import URL_RULES

_ASCII_LOWER_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_URL_RULE_VALUES = ", ".join(
    f"('{rule}', '{verdict}')" for rule, verdict in URL_RULES.items()
)

EXACT_DUPLICATE_OWNERS = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, sha256(plain) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}) AS plain FROM documents)
    WINDOW equal AS (PARTITION BY plain)"""

# Equivalent to url_verdicts without mined rules. The verdict is null if no curated rule matches.
CURATED_URL_VERDICTS = f"""
    WITH parsed AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules AS (
        SELECT rule, verdict, split_part(rule, '/', 1) AS domain, rule[len(domain) + 1:] AS prefix
        FROM (VALUES {_URL_RULE_VALUES}) AS listed(rule, verdict))
    SELECT page_id, host, path, arg_max(rule, len(rule)) AS rule,
           arg_max(verdict, len(rule)) AS verdict
    FROM parsed LEFT JOIN rules
         ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL"""
