"""Which lines are rows, which frame a dump, on lines written by hand."""

import pytest

from linetally.functions.xmlrows import is_plain_row, is_structure, parse_xml_rows


@pytest.mark.parametrize("line,row,structure", [
    ('<row Id="2" />', True, False),
    ('\t<row Id="2"/>\r', True, False),
    ('<row Id="2" /> trailing junk />', False, False),
    ('<row Id="2" /><row Id="3" />', False, False),
    ('<row Id="2"></row><row Id="3"></row>', False, False),
    ('<row Id="4"><a/></row>', True, False),
    ('<row Id="5"><!-- c --></row>', True, False),
    ('<row Id="6"><a></row>', False, False),
    ('<row Id="a > b"/>', True, False),
    ('<row Id="7"', False, False),
    ('<rows Id="7"/>', False, False),
    ("<comments>\t", False, True),
    ("</comments>\r", False, True),
    ("<comments> x", False, False),
    ("", False, True),
])
def test_line_kinds(spark, line, row, structure):
    lines = spark.createDataFrame([(line,)], "line string")
    assert parse_xml_rows(lines, ["Id"]).first().is_row == row
    assert lines.select(is_structure("line")).first()[0] == structure


@pytest.mark.parametrize("line,is_row", [
    ('<row Id="1"><row Id="2"></row></row>', True),
    ('<row Id="1"><![CDATA[</row>]]></row>', True),
    ('<row Id="1"><a>x</a><row/></row>', True),
    ('<row Id="1" Text="a > b" />', True),
    ('<row Id="1"></row><row Id="2"></row>', False),
    ('<row Id="1"></row><a/><row Id="2"></row>', False),
    ('<row Id="1"><row Id="2"></row>', False),
    ('<row Id="1"/> text />', False),
    ('<row Id="1" / b />', False),
    ('<rows Id="1"/>', False),
    ('<row Id="1"></row></around-the-line><around-the-line><row></row>', False),
])
def test_one_element_named_row(spark, line, is_row):
    # Invented lines, some malformed on purpose.
    row = parse_xml_rows(spark.createDataFrame([(line,)], "line string"), ["Id"]).first()
    assert (row["is_row"], row["Id"]) == (is_row, "1" if is_row else None)


def test_rows_at_first_sight_are_well_formed(spark):
    # Lines made up for the test.
    values = ["a", "", "a > b", "it's", "&lt;&amp;&#xA;", "é \U0001F600", "a\tb", "&#0;", "&no;", "a & b", "a < b", "\x01", "￾", "\x85", "x" * 100_000]
    lines = [f'<row Id="{value}" Text="b" />' for value in values]
    lines += ['<row/>', ' <row Text="b"/>\r', '<row Id="1" Id="2" />', '<row Text="b" Id="1" />', '<row Id="1"Text="b" />', '<row\x0bId="1" />', '<row Id="1" /><row />', '<rowId="1" />', "<row Id='1' />"]
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    parsed = parse_xml_rows(rows, [], "line", ("line",)).withColumn("plain", is_plain_row("line", ["Id", "Text"])).collect()
    assert [row["line"][:60] for row in parsed if row["plain"] and not row["is_row"]] == []
    assert {row["line"] for row in parsed if row["plain"]} == {lines[i] for i in (0, 1, 2, 3, 4, 5, 6, 14, 15, 16)}
