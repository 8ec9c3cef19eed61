"""Landed lines read with plain Python, to compare jobs with plain loops over the same rows."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

EDGE = "".join(map(chr, range(33)))
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")


def landed(source_dir, table, *columns):
    """Rows of a landed table; one value each if a single column is asked for."""
    rows = pq.read_table(os.path.join(source_dir, f"{table}.parquet"), columns=list(columns)).to_pylist()
    return [row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns) for row in rows]


def time(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f") if TIME.fullmatch(text or "") else None
    except ValueError:
        return None


def comments(lines):
    """The trimmed attributes of every line that is one element named row."""
    for line in lines:
        try:
            element = ET.fromstring(line.strip())
        except ET.ParseError:
            continue
        if element.tag == "row":
            yield {name: value.strip(EDGE) for name, value in element.attrib.items()}


def tags(line):
    """The normalized tokens of a tag line."""
    return [token.upper().strip(EDGE) for token in line.rstrip(",").split(",")] if line.strip(",") or not line else []


def dump(*rows):
    """Dump lines with the given attributes."""
    return ["<row " + " ".join(f'{name}="{value}"' for name, value in row.items()) + " />" for row in rows]


def lines_table(spark, lines):
    return spark.createDataFrame([("made/up.txt", i, line) for i, line in enumerate(lines)], "file string, offset long, line string")
