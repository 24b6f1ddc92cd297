"""Brute-force reference implementations of the operators in plain Python."""

import re
import string
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

WHITESPACE = " \t\n\v\f\r"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_duckdb(data_dir, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return Counter(connection.sql(sql).fetchall())


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in ids}


def shingles(text, width=5):
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return {
        tuple(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))
    } - {()}


def jaccard_components(docs, threshold_pct=80, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    roots = components(shingle_sets, edges)
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


def deduplicate_lines(docs):
    """Return each document's ID, deduplicated text, original line count and dropped line count."""
    first_doc_by_line, results = {}, Counter()
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = line.strip(WHITESPACE).translate(_ASCII_LOWERCASE_TABLE)
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
