"""Builds X10 line tables for tests from compact table specs."""

HEADER = [
    "mod; DD.MM.YYYY; HH:MM:SS; free",
    'src; "fixture"; "01.06.2025"; "12:00:00"',
    'chs; "ISO8859-1"',
    'ver; "1"',
    'ifv; "1"',
    'dve; "1"',
    'fft; ""',
    "",
]


def _fmt(v):
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return '"' + v.replace('"', '""') + '"'
    return str(v)


def x10_file(table, columns, types, rows, declared=None):
    """Lines of one X10 file."""
    out = list(HEADER)
    out.append(f"tbl; {table}")
    out.append("atr; " + "; ".join(columns))
    out.append("frm; " + "; ".join(types))
    for r in rows:
        out.append("rec; " + "; ".join(_fmt(v) for v in r))
    out.append(f"end; {len(rows) if declared is None else declared}")
    out.append("eof; 1")
    return out


def lines_rows(delivery_id, files):
    """(delivery_id, file_name, line_no, line) rows for {file_name: [lines]}."""
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((delivery_id, name, i, line))
    return rows


LINES_SCHEMA = "delivery_id string, file_name string, line_no int, line string"


def timetable_files(with_run_102_103=True, through_link=True):
    """The small network of the timetable cases: one line, four stops, three trips."""
    n9, n2, n6, n10 = "num[9.0]", "num[2.0]", "num[6.0]", "num[10.0]"
    files = {
        "rec_ort.x10": x10_file(
            "REC_ORT",
            ["ONR_TYP_NR", "ORT_NR", "ORT_REF_ORT", "ORT_REF_ORT_NAME", "ORT_POS_BREITE", "ORT_POS_LAENGE"],
            [n2, n6, n6, "char[40]", n10, n10],
            [(1, 101, 1, "Nord Hbf", 483000000, 90000000), (1, 102, 2, "Marktplatz", 483036000, 90000000),
             (1, 103, 3, "Mühle", 483112000, 90000000), (1, 104, 4, "Süd Bf", 483148000, 90000000),
             (1, 105, 2, "Marktplatz", 483036000, 90036000), (2, 900, 9, "Depot", 0, 0)]),
        "rec_lid.x10": x10_file(
            "REC_LID", ["LI_NR", "STR_LI_VAR", "LI_RI_NR", "LIDNAME", "LI_KUERZEL"],
            [n6, "char[6]", n2, "char[40]", "char[6]"],
            [(7, "1", 1, "Nord - Süd", "7"), (7, "2", 2, "Süd - Nord", "7R")]),
        "lid_verlauf.x10": x10_file(
            "LID_VERLAUF", ["LI_NR", "STR_LI_VAR", "ONR_TYP_NR", "ORT_NR"], [n6, "char[6]", n2, n6],
            [(7, "1", 2, 900)] + [(7, "1", 1, n) for n in (101, 102, 103, 104)]),
        "firmenkalender.x10": x10_file(
            "FIRMENKALENDER", ["BETRIEBSTAG", "TAGESART_NR"], ["num[8.0]", n2],
            [(20250602, 1), (20250330, 2), (20251026, 2)]),
        "sel_fzt_feld.x10": x10_file(
            "SEL_FZT_FELD", ["FGR_NR", "ONR_TYP_NR", "ORT_NR", "SEL_ZIEL_TYP", "SEL_ZIEL", "SEL_FZT"],
            [n9, n2, n6, n2, n6, n6],
            [(1, 1, 101, 1, 102, 120)] + ([(1, 1, 102, 1, 103, 180)] if with_run_102_103 else [])
            + [(1, 1, 103, 1, 104, 120)]),
        "ort_hztf.x10": x10_file("ORT_HZTF", ["FGR_NR", "ONR_TYP_NR", "ORT_NR", "HP_HZT"], [n9, n2, n6, n6],
                                 [(1, 1, 102, 30)]),
        "rec_frt_hzt.x10": x10_file("REC_FRT_HZT", ["FRT_FID", "ONR_TYP_NR", "ORT_NR", "FRT_HZT_ZEIT"],
                                    [n10, n2, n6, n6], [(1, 1, 102, 15)]),
        "REC_FRT.X10": x10_file(
            "REC_FRT", ["FRT_FID", "TAGESART_NR", "LI_NR", "STR_LI_VAR", "FGR_NR", "FRT_START"],
            [n10, n2, n6, "char[6]", n9, n6],
            [(1, 1, 7, "1", 1, 28800), (2, 1, 7, "1", 1, 90000), (3, 2, 7, "1", 1, 9000)]),
    }
    if through_link:
        files["rec_frt_durchbindung.x10"] = x10_file(
            "REC_FRT_DURCHBINDUNG", ["FRT_FID1", "FRT_FID2"], [n10, n10], [(1, 2)])
    return files
