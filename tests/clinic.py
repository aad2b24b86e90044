"""Two small clinical test datasets. All patients, concept ids and malformed lines are synthetic.

`BASE_TABLES` is small enough to verify by hand. `EDGE_CASE_TABLES` adds the edge cases that an export may contain.
"""

from cohortloom.schemas import VOCABULARY


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names. A short row leaves the trailing columns unset."""
    return [dict(zip(columns.split(), row)) for row in rows]


def concepts(*rows: tuple) -> list[dict]:
    records = table(
        "concept_id vocabulary_id concept_code standard_concept concept_name concept_class_id",
        *rows,
    )
    defaults = {"standard_concept": "S", "concept_class_id": "Term", "domain_id": "Any"}
    with_defaults = [defaults | row for row in records]
    return [
        row | {"invalid_reason": None if row["standard_concept"] else "U"}
        for row in with_defaults
    ]


def edges(relationship_id: str, *pairs: tuple) -> list[dict]:
    records = table("concept_id_1 concept_id_2 invalid_reason", *pairs)
    return [row | {"relationship_id": relationship_id} for row in records]


def hierarchy(concept_rows: list[dict], *pairs: tuple[int, int]) -> list[dict]:
    """Build ancestor rows from the given ancestor-descendant pairs, plus self pairs for the standard concepts."""
    self_rows = [
        (row["concept_id"], row["concept_id"], 0, 0)
        for row in concept_rows
        if row["standard_concept"]
    ]
    return table(
        " ".join(VOCABULARY["concept_ancestor"]),
        *self_rows,
        *((*pair, 1, 1) for pair in pairs),
    )


def make_vocabulary_lines(file_name: str, *lines: str) -> list[dict]:
    """Build the numbered lines of a vocabulary file, replacing each ``|`` with a tab."""
    texts = (line.replace("|", "\t") for line in lines)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def make_export_lines(
    batch_id: int, file_name: str, *lines: str, first_line_no: int = 1
) -> list[dict]:
    return [
        {
            "batch_id": batch_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, first_line_no)
    ]


RA = "69896004"
CRP = "1988-5"
ESR = "4537-7"
CONCEPT_HEADER = "|".join(VOCABULARY["concept"])

_BASE_CONCEPTS = concepts(
    (1, "Gender", "F"),
    (2, "Gender", "M"),
    (3, "Visit", "OP"),
    (10, "SNOMED", RA),
    (11, "SNOMED", "RA-SUB"),
    (12, "SNOMED", "RA-OLD", None),
    (20, "SNOMED", "49601007"),
    (21, "SNOMED", "HTN"),
    (22, "SNOMED", "64859006"),
    (23, "SNOMED", "73211009"),
    (30, "LOINC", CRP),
    (31, "LOINC", ESR),
    (32, "UCUM", "mg/L"),
    (40, "RxNorm", "I-MTX", "S", "Methotrexate", "Ingredient"),
    (41, "RxNorm", "I-ADA", "S", "adalimumab", "Ingredient"),
    (42, "RxNorm", "MTX"),
    (43, "RxNorm", "COMBO"),
)

BASE_TABLES = {
    "patients": table(
        "id birthdate deathdate gender state_name marital",
        ("p1", "1960-02-29", None, "F", "Massachusetts", "M"),
        ("p2", "1950-07-04", "2023-05-01", "M", "Massachusetts", "S"),
        ("p3", "1985-12-31", None, "F", "Massachusetts"),
        ("p4", "1990-01-01", None, "U", "Vermont"),
    ),
    "encounters": table(
        "id start_time stop_time patient code",
        ("e1", "2020-01-10T23:30:00", "2020-01-11T01:00:00", "p1", "OP"),
        ("e2", "2019-06-01T09:00:00", None, "p2", "185347001"),
    ),
    "conditions": table(
        "start_date stop_date patient encounter code",
        ("2020-01-10", None, "p1", "e1", RA),
        ("2021-01-01", None, "p1", None, "RA-SUB"),
        ("2019-06-01", "2022-01-01", "p2", "e2", "RA-SUB"),
        ("2022-03-01", None, "p3", "e9", RA),
        ("2015-01-01", None, "p1", None, "HTN"),
        ("2016-01-01", None, "p1", None, "HTN"),
        ("2018-01-01", None, "p4", None, "HTN"),
        ("2020-01-01", None, "p2", None, "73211009"),
        ("2023-01-01", None, "p3", None, "73211009"),
        ("2020-01-01", None, "p4", None, "RA-OLD"),
        ("2020-01-01", None, "p9", None, RA),
    ),
    "medications": table(
        "start_time stop_time patient encounter code",
        ("2020-01-20T08:00:00", "2020-02-19T08:00:00", "p1", "e1", "MTX"),
        ("2020-03-10T08:00:00", None, "p1", None, "COMBO"),
        ("2019-05-27T08:00:00", None, "p2", "e2", "COMBO"),
        ("2020-01-01T08:00:00", None, "p4", None, "MTX"),
    ),
    "observations": table(
        "obs_time patient encounter code obs_value units obs_type",
        ("2020-01-05T10:00:00", "p1", None, CRP, "12.5", "mg/L", "numeric"),
        ("2020-02-09T10:00:00", "p1", "e1", CRP, "<5", "mg/L", "numeric"),
        ("2019-06-01T10:00:00", "p2", "e2", ESR, "40", "mm/h", None),
        ("2019-06-02T10:00:00", "p2", None, CRP, "high", None, "text"),
        ("2020-01-01T10:00:00", "p4", None, CRP, "1.0", "mg/L", "numeric"),
    ),
    "concept": _BASE_CONCEPTS,
    "concept_ancestor": hierarchy(
        _BASE_CONCEPTS, (10, 11), (20, 21), (40, 42), (40, 43), (41, 43)
    ),
    "concept_relationship": edges("Maps to", (12, 10)),
}

LONG_NOTE = 'said "fine", then\r\nleft; ' * 1500
_BIG_ID = 2**31 + 7

_EDGE_CASE_CONCEPTS = concepts(
    (4, "Gender", "F"),
    (5, "Visit", "IP"),
    (6, "Visit", "IP"),
    (7, "Visit", "OLD", None),
    (13, "SNOMED", "RA-OLDER", None),
    (14, "SNOMED", "LOOP-A", None),
    (15, "SNOMED", "LOOP-B", None),
    (16, "SNOMED", RA),
    (24, "SNOMED", "GROUP", "C"),
    (_BIG_ID, "SNOMED", "HTN"),
    (33, "UCUM", "mg/L"),
    (34, "LOINC", CRP),
    (44, "RxNorm", "MTX"),
    (45, "RxNorm", "I-MTX2", "S", "METHOTREXATE", "Ingredient"),
    (46, "RxNorm", "I-PAD", "S", "etanercept ", "Ingredient"),
    *((concept_id, "ICD10CM", f"M{concept_id}", None) for concept_id in range(50, 55)),
)
_EDGE_CASE_NUMBERS = (
    " 7.2 ",
    "1.2e1",
    ".5",
    "5.",
    "+3",
    "-2",
    "0",
    "5d",
    "1,5",
    "NaN",
    "1e999",
    "1_0",
    "٣",
    "4\n",
    "",
    None,
)

_EDGE_CASE_ROWS = {
    "patients": table(
        "id birthdate deathdate gender state_name marital address zip",
        (
            "p1",
            "1961-01-01",
            "2024-01-01",
            "f",
            "massachusetts",
            "",
            ' 1 "Rear", Żółw St ',
            "00100",
        ),
        (
            "p1",
            "1961-01-01",
            "2024-01-01",
            "f",
            "massachusetts",
            "",
            ' 1 "Rear", Żółw St ',
            "00100",
        ),
        ("p5",),
        ("p6", "1980-01-01", "1970-01-01", "F", "Massachusetts", "m", "", None),
        ("p7", "1980-01-02", "2030-01-01", "F", "Massachusetts", "M ", None, ""),
        ("p8", "1960-05-05", None, "F", None, None, ' 1 "Rear", Żółw St ', "00100"),
        ("p10", "1904-01-01", None, "M", "Massachusetts"),
        ("", "1904-01-02", None, " M", "Massachusetts"),
    ),
    "encounters": table(
        "id start_time stop_time patient code encounterclass payer total_claim_cost payer_coverage",
        ("e1", "2020-01-12T00:00:00", None, "p2", "IP", "stay", "b", "10.00", "12.50"),
        (
            "e3",
            "2020-01-01T08:00:00",
            "2020-01-30T08:00:00",
            "p1",
            "IP",
            "stay",
            "a",
            "-5.00",
            None,
        ),
        (
            "e4",
            "2020-01-31T23:59:59.000001",
            "2020-01-01T00:00:00",
            "p1",
            "OLD",
            "stay",
            None,
            None,
            "1.00",
        ),
        ("e5", "2020-02-02T08:00:00", None, "p1", None, "stay", "b"),
        ("e6", "2020-02-02T08:00:00", None, "p1", "OP ", None, "a"),
        ("e7", "2020-02-03T07:00:00", None, "p1", "OP", None, "a"),
        ("e8", None, "2020-02-03T07:00:00", "p1", "OP", "stay", "a", "3.00"),
        ("e10", "2020-02-03T07:00:00", None, "P1", "OP"),
        ("e11", "2020-02-03T07:00:00", None, None, "OP"),
    ),
    "conditions": table(
        "start_date stop_date patient encounter code description exported_on",
        (None, None, "p5", None, RA),
        (None, None, "p7", None, RA),
        ("2024-12-31", "2025-01-01", "p7", "e1", RA, "late, and\nsplit", "2025-01-01"),
        ("2019-01-01", "2018-01-01", "p2", "e11", "RA-SUB", None, "2021-01-01"),
        ("2020-06-01", None, "p6", None, RA, None, "2022-02-01"),
        ("2020-06-01", None, "", "", RA),
        ("2020-06-01", None, "p8", None, f"{RA} "),
        ("2020-06-01", None, None, "e1", RA),
        ("2020-06-01", None, "p1", None, None),
        *[("2015-01-31", "2015-12-02", "p1", None, "HTN")] * 3,
        (None, None, "p3", None, "HTN"),
        *(
            (f"2021-0{month}-01", None, patient, None, code)
            for patient in ("p1", "p3")
            for month, code in ((1, "64859006"), (2, "73211009"), (3, "LOC-1"))
        ),
        (),
    ),
    "medications": table(
        "start_time stop_time patient encounter code totalcost payer_coverage",
        *[
            (
                "2020-01-25T08:00:00",
                "2020-01-26T08:00:00",
                "p1",
                "e1",
                "MTX",
                "4.10",
                "4.20",
            )
        ]
        * 2,
        ("2020-04-09T23:00:00", "2020-04-09T01:00:00", "p1", None, "MTX"),
        ("2020-05-10T08:00:00", "2022-01-01T08:00:00", "p1", None, "MTX", "-1.00"),
        (None, "2022-05-01T08:00:00", "p3", None, "COMBO"),
        ("2022-05-01T08:00:00", None, "p3", None, "MTX"),
        (None, None, "p7", None, "COMBO"),
        ("2021-05-01T08:00:00", None, "p5", None, "I-ADA"),
        ("2021-05-01T08:00:00", None, "", None, "I-PAD"),
        ("2021-05-01T08:00:00", None, "p9", None, "MTX"),
        (),
    ),
    "procedures": table(
        "start_time patient encounter code base_cost",
        ("2019-01-10T10:00:00", "p1", "e1", "HTN", "7.00"),
        ("2019-01-09T10:00:00", "p1", "e2", "RA-OLDER", "8.00"),
        ("2021-01-08T10:00:00", "p1", None, "GROUP", None),
        ("2021-01-09T10:00:00", "p1", None, None, "9.00"),
        (),
    ),
    "observations": table(
        "obs_time patient encounter code obs_value units obs_type exported_on",
        *(
            (
                f"{2020 + n // 12}-{n % 12 + 1:02d}-10T23:30:00",
                "p1",
                "e1",
                CRP,
                text,
                "mg/L",
                "numeric",
            )
            for n, text in enumerate(_EDGE_CASE_NUMBERS)
        ),
        ("2020-01-10T23:30:00", "p1", "e3", CRP, " 7.2 ", None, "Text", "2023-01-01"),
        ("2021-04-10T23:30:00", "p1", "e3", CRP, None, "", "", "2023-01-01"),
        ("2019-05-27T10:00:00", "p2", None, ESR, "0", "mm/h", "text "),
        ("2019-11-13T10:00:00", "p2", None, ESR, "20", "mm/h", None),
        ("2019-12-03T10:00:00", "p2", None, ESR, "30", "mm/h", None),
        ("2020-03-08T02:30:00", "p5", None, CRP, "9", None, None),
        (None, "", None, CRP, "9", None, None),
        ("2020-01-01T00:00:00", "p1", "e1", "NOTE", LONG_NOTE, "mg/L", "string"),
        ("2020-01-01T00:00:00", "p1", "e1", None, "", None, "social-history"),
        (),
    ),
    "export_lines": [
        *make_export_lines(
            1,
            "patients.csv",
            "Id,BIRTHDATE,DEATHDATE,GENDER,ADDRESS,ZIP",
            'n1,1970-01-01,,F,"1 ""Rear"", Żółw St",00100',
            "p4,1990-01-01,,U",
            "p3,1985-12-31,,M",
            "",
            ",1970-01-01",
            "n2,1970-02-30,never",
            "n3,1970-1-1",
            'n4,1970-01-01,,F,"unclosed',
            'n5,1970-01-01,,F,in"side',
            'n6,1970-01-01,,F,"after" wards',
            "n7,1970-01-01,,F,,,",
            "Id,BIRTHDATE,DEATHDATE,GENDER,ADDRESS,ZIP",
        ),
        *make_export_lines(
            2,
            "patients.csv",
            '"GENDER","id","Id","SITE NOTE","DEATHDATE"',
            '"","x","n1"," ","2024-02-29"',
        ),
        *make_export_lines(3, "patients.csv", "n8,1970-01-01", first_line_no=2),
        *make_export_lines(
            5, "patients.csv", "PERSON_ID,PATIENT,SELECT,Id", "7,p1,x,n10"
        ),
        *make_export_lines(4, "patients.csv", '"Id,BIRTHDATE', "n9,1970-01-01"),
        *make_export_lines(
            1,
            "encounters.csv",
            "Id,START,STOP,PATIENT,CODE,TOTAL_CLAIM_COST",
            "x1,2024-01-31T23:30:00Z,,n1,IP,-12.5",
            "x1,2024-01-30T23:30:00Z,,p1,OP,3",
            "e1,2024-01-31T23:30:00Z,,n1,OP,1",
            ",2024-01-31T23:30:00Z,,n1,OP,1",
            "x2,2024-01-31T23:30:00Z,,nobody",
            "x3,2024-01-31,,n1",
            "x4,2024-01-31T25:00:00Z,,n1",
            "x5,,,n1,OP,1e3",
            "x6,,,n1,OP,99999999999999999",
        ),
        *make_export_lines(
            1,
            "conditions.csv",
            "CODE,PATIENT,START,ENCOUNTER",
            f"{RA},n1,2024-01-31,x1",
            "HTN,p1,,e1",
            "HTN,,",
        ),
        *make_export_lines(
            1,
            "observations.csv",
            "DATE,PATIENT,ENCOUNTER,CODE,VALUE,UNITS,TYPE",
            f"2024-02-01T00:00:00Z,n1,x2,{CRP},4,mg/L,numeric",
            '2024-02-01T00:00:00Z,n1,,NOTE,"' + 'said ""fine"", ' * 3000 + '",,text',
        ),
        *make_export_lines(1, "medications.csv", "START,PATIENT,CODE"),
        *make_export_lines(
            1,
            "devices.csv",
            "START,PATIENT,ENCOUNTER,CODE",
            "2024-02-01T23:59:59Z,p1,e1,HTN",
            ",n1,,",
            ",p2",
        ),
        *make_export_lines(
            1,
            "organizations.csv",
            "Id,NAME",
            'o1,"North, East"',
            "o2,Old",
            "o2,New",
            ",Nameless",
        ),
        *make_export_lines(2, "organizations.csv", "NAME,Id", ",o1"),
        *make_export_lines(
            1,
            "providers.csv",
            "Id,ORGANIZATION,NAME,GENDER",
            "d1,o1,One,M",
            "d1,o2,,F",
            "d2,o9,Two,f",
            "d3",
        ),
        *make_export_lines(
            1,
            "claims_transactions.csv",
            "Id,PATIENTID,TYPE,AMOUNT,TYPE,AMOUNT",
            "t1,n1,CHARGE,1.50,2,waived",
            "t2,n1,CHARGE,waived,2,1.50",
            "t3,,,,2,3",
        ),
        *make_export_lines(
            2, "lab panels.csv", "PATIENTID,AMOUNT,2ND", "p1,2.00,x", "p2,two"
        ),
    ],
    "vocab_lines": [
        *make_vocabulary_lines(
            "CONCEPT.csv",
            CONCEPT_HEADER,
            f'17|"Arthritis|Any|SNOMED|Term|S|{RA}|19700101|20991231|',
            "12|Now standard|Any|SNOMED|Term|S|RA-OLD|19700101|20991231|",
            "21|Renamed|Any|SNOMED|Term|S|HTN",
            "5||Any|Visit|Term|S|IP|19700101|20991231|",
            "",
            "x1|Bad id|Any|SNOMED|Term|S|LOC-1|never|20991231|",
            "99999999999999999999|Huge id",
            "18|Too long|Any|SNOMED|Term|S|LOC-1|19700101|20991231||",
        ),
        *make_vocabulary_lines(
            "CONCEPT_CPT4.csv",
            "concept_name|concept_id|valid_end_date",
            "|60|never",
            " |61|20991231",
            "|x",
        ),
        *make_vocabulary_lines(
            "CONCEPT_RELATIONSHIP.csv",
            "concept_id_1|concept_id_2|relationship_id",
            "5|17|Maps to",
            "5|9|Maps to",
        ),
        *make_vocabulary_lines(
            "DRUG_STRENGTH.csv",
            "drug_concept_id|amount_value",
            "42|1e40",
            "42|2,5",
            "42| 5 ",
            "4.2|5",
        ),
        *make_vocabulary_lines("DOMAIN.csv", "domain_id|domain_name", "Any|Anything")[
            1:
        ],
        *make_vocabulary_lines("README.csv", "title", "ignored"),
        *make_vocabulary_lines(
            "SOURCE_TO_CONCEPT_MAP.csv",
            "source_code|source_vocabulary_id|target_concept_id|invalid_reason",
            *["LOC-1|Site|21"] * 2,
            "RA-OLD|SNOMED|10|",
            "LOC-2|Site|12|",
            "LOC-3|Site|999|",
            "LOC-4|Site|21|D",
            "LOC-5|Site|21.0|",
            "|Site|21|",
            "LOC-6|Site|21||",
        ),
    ],
    "concept": _EDGE_CASE_CONCEPTS,
    "concept_ancestor": hierarchy(
        _EDGE_CASE_CONCEPTS,
        (24, 21),
        (24, _BIG_ID),
        (40, 44),
        (45, 42),
        *((40, unknown_id) for unknown_id in range(900, 930)),
    ),
    "concept_relationship": [
        *edges("Maps to", (5, 3), (5, 7, "D"), (13, 12), (13, 11, "D"), (999, 10)),
        *edges(
            "Concept replaced by",
            (13, 12),
            (12, 11),
            (12, 10),
            (14, 15),
            (15, 14),
            (7, 3, "D"),
        ),
        *edges(
            "Is a",
            (11, 10),
            (21, 24),
            (24, 20),
            (51, 50),
            (52, 51),
            (53, 52),
            (51, 53),
            (53, 53),
            (54, 10),
        ),
        *edges("Has ingredient", (42, 40), (43, 40), (43, 41, "D")),
    ],
    "drug_strength": table(
        "drug_concept_id ingredient_concept_id amount_value amount_unit_concept_id invalid_reason",
        (42, 40, "5", 32),
        (44, 40, "5.0000e+00", 32),
        (42, 45, "0.00000000005", 32),
        (44, 45, "1e40", 32),
        (43, 40, "5.000", 32, "D"),
        (43, 41, "40", None),
        (41, 41, "2,5", 32),
    ),
}

EDGE_CASE_TABLES = {
    name: [*BASE_TABLES.get(name, ()), *rows] for name, rows in _EDGE_CASE_ROWS.items()
}
