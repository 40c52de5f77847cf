"""Edge-case input tables for tests. All data is synthetic, including the corrupt text."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from math import inf, nan

from tests.building import (
    BASE_TIMESTAMP,
    make_command_header,
    make_feature,
    make_variant_rows,
)
from varloom import schemas

INTEGERS = [
    "1",
    "2",
    "3",
    "12",
    "+2",
    "007",
    "0",
    "-4",
    "2147483648",
    "99999999999999999999",
]
INVALID_INTEGERS = [
    "",
    ".",
    " 2",
    "2 ",
    "2.0",
    "1e3",
    "NA",
    "nan",
    "٣",
    "0x1F",
    "2L",
    '"2',
]
NUMBERS = [
    "0.50",
    ".5",
    "5.",
    "-1.5E-3",
    "+7",
    "1.2.3",
    "1d",
    "Infinity",
    "1e",
    "1_0",
    "",
    ".",
]
GENES = [
    "ALPHA",
    "ALPHA",
    "AL.PHA",
    "alpha",
    "BETA.1",
    "BETA1",
    "GÈNE",
    "ALPHA ",
    "G'1\\",
    "Z𝔾",
]
EFFECTS = [
    "splice_region_variant&synonymous_variant",
    "synonymous_variant&splice_donor_variant",
    "synonymous_variant",
    "non_synonymous_variant&splice_region_variant",
    "no_splice_site&synonymous_variant",
    "SPLICE_region&synonymous_variant",
    "missense_variant",
    "stop_gained",
]
IMPACTS = ["HIGH", "MODERATE", "MODERATE", "LOW", "MODIFIER", "high"]
SAMPLES = [
    "ORVA_0001_1_BM",
    "007",
    "7",
    "a/b",
    "S É",
    "s1",
    "S1",
    "S2",
    "S3",
    "S4",
    "S5",
    "S6",
]
READ_COUNTS = [
    "rna_ref_count",
    "rna_alt_count",
    "gen0_ad1",
    "gen1_ad0",
    "gen1_ad1",
    "gen1_dp",
]
TRANSCRIPTS = [f"T{number}" for number in range(9)]
# Positions cluster on both sides of the block boundaries where the operators partition data.
ANCHOR_POSITIONS = [100, 1000, 262_100, 1_048_500]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    features = generator.features()
    variants = generator.variants()
    entries = generator.entries()
    return {
        "vcf_lines": generator.vcf_lines(),
        "gtf_lines": generator.gtf_lines(features),
        "extract_lines": generator.extract_lines(),
        "feature_docs": features,
        "somatic_variants": variants,
        "sample_records": entries,
        "record_updates": generator.updates(entries),
        "sample_docs": generator.documents(),
        "tumor_samples": generator.register(),
        "assay_labels": generator.labels(variants),
        "gene_panels": generator.panels(),
    }


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def position(self):
        return self.choice(ANCHOR_POSITIONS) + self.randint(0, 90)

    def integer_text(self, default):
        return (
            str(default)
            if self.random() < 0.75
            else self.choice(INTEGERS + INVALID_INTEGERS)
        )

    def time(self):
        return BASE_TIMESTAMP + timedelta(
            hours=self.choice([0, 23, 24, 25, 1655, 1656, 1680])
        )

    def annotation_text(self):
        fields = [
            "T",
            self.choice([*EFFECTS, "", "."]),
            self.choice(IMPACTS),
            self.choice([*GENES, "", "."]),
            self.choice(["G1", "G2", "", "."]),
            "transcript",
            self.choice(TRANSCRIPTS),
            "protein_coding",
            self.choice(["1/3", "2", "/3", "x/y", "1/2/3"]),
            "c.1=",
            "p.(=)",
            *self.choices(["10/90", "10", "/90", "./.", " 1/2 ", "1/2/3", ""], k=3),
            self.integer_text(5),
            "WARNING",
            "extra",
        ]
        return "|".join(fields[: self.choice([0, 1, 4, 5, 16, 16, 16, 16, 16, 17])])

    def info_entry(self):
        score_label = self.choice(schemas.SCORE_FIELDS).label
        lof_values = ["(ALPHA|G1|2|0.50)", "(A(1)|.|x|1|more)", "()", "", ".", "B"]
        return self.choice(
            [
                f"CALLERS_COUNT={self.integer_text(3)}",
                f"{score_label}={','.join(self.choices(NUMBERS, k=self.randint(1, 3)))}",
                f"{score_label.lower()}=1",
                f"LOF={','.join(self.choices(lof_values, k=self.randint(1, 3)))}",
                f"RNA_ALT_FREQ={self.choice(NUMBERS)}",
                f"RNA_REF_COUNT={self.integer_text(8)}",
                self.choice(
                    [
                        "CALLERS_COUNT",
                        "PRIOR_CALLERS_COUNT=9",
                        "CALLERS_COUNT2=9",
                        "ANN",
                    ]
                ),
                self.choice(
                    ["DB", "DB=0", "db", "COSMIC_C", "COSMIC", "1000G", "XDB", "N=DB"]
                ),
                self.choice(
                    [
                        "",
                        "=5",
                        ".",
                        "A,B=1",
                        "NOTE=LOF=x",
                        "SEURAT",
                        "RNA_ALT_COUNT=1=2",
                    ]
                ),
            ]
        )

    def vcf_record(self):
        info_entries = [
            f"CALLERS_COUNT={self.integer_text(self.randint(1, 3))}",
            f"ANN={','.join(self.some(self.annotation_text, 3))}",
            *self.some(self.info_entry, 6),
        ]
        self.shuffle(info_entries)
        genotype_values = [
            "0/1",
            "15,5",
            "7",
            "3,",
            ",4",
            "1,2,3",
            "0.25",
            "nan",
            ".",
            "",
        ]
        fields = [
            self.choice(["1", "1", "1", "2", "chr1", ".", ""]),
            self.integer_text(self.position()),
            self.choice(["rs1", ".", ""]),
            self.choice(["C", "C", "C", "c", "CN", "C ", "."]),
            self.choice(["T", "T", "T,G", "<DEL>", ""]),
            ".",
            "PASS",
            ";".join(info_entries) if self.random() < 0.95 else self.choice([".", ""]),
            ":".join(
                self.choices(["GT", "AD", "AR", "DP", "ad", ""], k=self.randint(1, 5))
            ),
            *(
                ":".join(self.choices(genotype_values, k=self.randint(1, 6)))
                for _ in range(3)
            ),
        ]
        return "\t".join(fields[: self.choice([1, 5, 8, 10, 12, *[11] * 15])])

    def vcf_lines(self):
        headers = {
            "b.vcf": [make_command_header("ORVA_0001_1_BM_Sorted_T1")],
            "B a=1%41.vcf": [
                make_command_header("ORVA_0001_1_BM"),
                make_command_header("second"),
            ],
            "007.vcf": [],
            "_é*[1].vcf": [make_command_header("a/b-c")],
            "S1.vcf": ["##SnpEffCmd=short", make_command_header("unused")],
            "S2.vcf.vcf": ['##SnpEffCmd="x a- "'],
            ".vcf": ["a record, not a header: SnpEffCmd= a-b c"],
            "ignored.VCF": [make_command_header("S3")],
            "sub/ignored.vcf": [make_command_header("S4")],
        }
        extra_lines = [
            "",
            " \t " * 9,
            "#1\t5",
            " #1",
            "##INFO=<ID=DB,N=0>",
            "##INFO=<ID=A,B,N=1>",
        ]
        extra_lines += ["##INFO=<ID=ANN", "##INFO=<ID=LOF,", " ##INFO=<ID=SEURAT,N=0>"]
        rows = [
            {
                "file_path": "only header.vcf",
                "line_no": 1,
                "line": make_command_header("S5"),
            }
        ]
        for path, header_lines in headers.items():
            body = [self.vcf_record() for _ in range(70)] + self.sample(extra_lines, 6)
            self.shuffle(body)
            line_no = 0
            for line in body[:3] + header_lines + body[3:] + body[:2]:
                line_no += self.choice([1, 1, 1, 2, 5000, 20_000])
                rows.append({"file_path": path, "line_no": line_no, "line": line})
        self.shuffle(rows)
        return rows

    def features(self):
        rows = []
        for _ in range(260):
            start = self.position()
            transcript = self.choice(TRANSCRIPTS)
            gene = f"G{int(transcript[1]) % 4}"
            row = make_feature(
                self.choice(["exon", "exon", "exon", "CDS", "Exon"]),
                self.integer_text(start),
                start + self.choice([-3, 0, 1, 4, 9, 20, 20, 399, 400]),
                self.choice([*[gene] * 9, "G9", "", None]),
                self.maybe(transcript, 0.95),
                seqname=self.choice(["1", "1", "1", "2"]),
                strand=self.choice(["+-"[int(transcript[1]) % 2]] * 8 + ["."]),
                source=self.choice(
                    [*["protein_coding"] * 4, "protein_coding ", "*", "lincRNA"]
                ),
            )
            if row["feature_type"] == "CDS":
                row["start_pos"] = str(start)
            rows.append({**row, "attributes": self.maybe(row["attributes"], 0.97)})
        rows += [
            make_feature("exon", 5, 9_000_000_000_000, "LONG", "T-long", seqname="2"),
            make_feature("exon", 10, 19, "TINY", "T-tiny", seqname="3"),
            make_feature("exon", 21, 30, "TINY", "T-tiny", seqname="3"),
            make_feature("exon", 31, 40, "TINY", "T-tiny", seqname="3"),
            make_feature(
                "exon", 7_000_000_000, 7_000_000_050, "TINY", "T-tiny", seqname="3"
            ),
            *(
                make_feature(
                    "exon", start, start + 9, f"C{chain_index}", "T", seqname="4"
                )
                for chain_index in range(12)
                for start in (100 * chain_index, 100 * chain_index + 109)
            ),
        ]
        rows += rows[:20]
        return [
            {**row, "feature_id": 2**62 - 3 * index} for index, row in enumerate(rows)
        ]

    def gtf_lines(self, features):
        extra_attrs = [
            'note "x; gene_id y";',
            'note "";',
            "level 2;",
            'exon_number "x";',
        ]
        extra_attrs += ["exon_number 3"]
        extra_attrs += [
            'gene_id  "G1";',
            'tag "é𝔾"; tag b;',
            'open "quote',
            'a "1"; a0 "2"; A "3";',
        ]
        lines = ["#!comment", "", "\t", "1 protein_coding exon 1 2"]
        for row in (
            self.sample(features, 110)
            + [r for r in features if r["seqname"] in "34"][:9]
        ):
            id_attrs = [
                f'{key} "{value}";'
                for key, value in (row["attributes"] or {}).items()
                if value
            ]
            fields = [
                row[name] for name in ("seqname", "source", "feature_type", "start_pos")
            ]
            fields += [
                row["end_pos"],
                self.choice([*"....", *NUMBERS[:6]]),
                row["strand"],
            ]
            fields += [
                self.choice([*"..0123", "+1"]),
                " ".join(id_attrs + self.sample(extra_attrs, 2)),
                "x",
            ]
            if "G2" not in fields[8]:
                lines.append("\t".join(fields[: self.choice([3, 5, 8, 10, *[9] * 20])]))
        lines += ['1\ts\texon\t1\t2\t.\t?\t.\tgene_id "G1";', *lines[5:9]]
        return [
            {"file_path": f"m{line_no % 2}.gtf", "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]

    def table_cell(self, label):
        if label.endswith("GENE"):
            return ",".join(
                self.choices([*GENES, ".", ""], k=self.choice([1, 1, 1, 2]))
            )
        text_values = ["true", "false", "True", "a,", ",b"]
        return self.choice([*INTEGERS, *INVALID_INTEGERS, *NUMBERS, *text_values])

    def extract_lines(self):
        effect_labels = list(schemas.EFFECT_LAYOUT)
        narrow_labels = ["ANN[*]EFFECT", "P.OS", "ANN[*].GENE", "ANN[*]GENEID", ""]
        layouts = {
            "v1.csv": ("variant", list(schemas.VARIANT_LAYOUT)),
            "V2.csv": ("variant", self.sample(schemas.VARIANT_LAYOUT, 68)),
            "v3-headless.csv": ("variant", list(schemas.VARIANT_LAYOUT)),
            "e1.csv": ("effect", effect_labels),
            "E2.csv": ("effect", self.sample(effect_labels, 69)),
            "e3-narrow.csv": ("effect", narrow_labels),
            "e4-repeats.csv": ("effect", [*effect_labels, "P.O.S"]),
            "e5-lacking.csv": ("effect", effect_labels[2:]),
            "e6-headless.csv": ("effect", effect_labels),
        }
        rows = []
        for path, (layout, labels) in layouts.items():
            lines = ["\t".join(map(self.table_cell, labels)) for _ in range(20)]
            lines += [lines[0], "", lines[1] + "\t", lines[2].rpartition("\t")[0]]
            numbered_lines = {3000 * index: line for index, line in enumerate(lines, 1)}
            if "headless" not in path:
                numbered_lines[1] = "\t".join(labels)
            sample_id = "007" if "3" in path else "S1"
            file_metadata = {
                "file_path": path,
                "sample_id": sample_id,
                "layout": layout,
            }
            rows += [
                {**file_metadata, "line_no": line_no, "line": line}
                for line_no, line in numbered_lines.items()
            ]
        return rows

    def annotation(self):
        values = {
            "effect": self.choice(EFFECTS),
            "impact": self.choice(IMPACTS),
            "gene": self.choice([*GENES, "."]),
            "geneid": self.choice(["G0", "G1", "G2", "G3"]),
            "feature": self.choice(["transcript", "transcript", "motif"]),
            "featureid": self.choice([*TRANSCRIPTS, "T-long", "unknown"]),
            "hgvs_p": self.choice(["p.A1B", "p.A1C", "p.a1B"]),
            "cdna_pos": self.maybe(5, 0.6),
            "aa_pos": 1,
        }
        return self.maybe(
            {name: self.maybe(value, 0.93) for name, value in values.items()}, 0.95
        )

    def variant(self):
        def make_read_count():
            counts = [0, 0, -1, 2, 5, 10, 10, 40, 40, 90_000, 2**31 - 1]
            return self.maybe(self.choice(counts), 0.93)

        def make_score():
            return self.choice([None, nan, inf, -inf, 1.0, 2.5, -3.0, 30.0])

        def make_lof_entry():
            fraction = self.choice([0.5, 1.0, None, nan, inf])
            return self.maybe(
                {"gene": self.maybe(self.choice(GENES)), "perc": fraction}
            )

        alleles = [*"ACGTct", "CAG", "CAGAG", "caTg", "CTG", "", "<DEL>", "é", "N"]
        row = {
            "chrom": self.choice([*"1111223", "chr1", "10", "chrchr2", "Chr1"]),
            "pos": self.choice([self.position()] * 9 + [-5, 20, 3_500_000_020, 10**13]),
            "id": self.maybe(self.choice(["rs2", "rs10"]), 0.3),
            "ref": self.choice(alleles),
            "alt": ",".join(self.choices(alleles, k=self.choice([1, 1, 1, 1, 3]))),
            "callers_count": self.maybe(self.choice([1, 2, 3, 12])),
            "gen1_ar": self.choice([None, 0.25, nan]),
            "ann": self.maybe(self.some(self.annotation, 4), 0.93),
            "lof": self.maybe(self.some(make_lof_entry, 2), 0.5),
        }
        for flag in ("in_1000g", "db", "nhlbi", "seurat", "mutect", "strelka"):
            row[flag] = self.choice([None, False, False, True])
        for column in READ_COUNTS:
            row[column] = make_read_count()
        for name in ("cadd_phred", "sift_score", "lrt_score", "gerp___rs"):
            row[f"dbnsfp_{name}"] = self.maybe(self.some(make_score, 3))
        return {**row, "dbnsfp_reliability_index": [0.1]}

    def variants(self):
        rows = [
            {**self.variant(), "sample_id": self.choice(SAMPLES)} for _ in range(420)
        ]
        for row in self.choices(rows[:40], k=160):
            site = {name: row[name] for name in schemas.SITE_KEY}
            sample_id = self.choice([row["sample_id"], self.choice(SAMPLES)])
            rows.append({**self.variant(), **site, "sample_id": sample_id})
        for chain_index in range(9):
            rows += [
                {"sample_id": f"chain{chain_index}", "pos": 2 * chain_index + step}
                for step in range(6)
            ]
        for copy_index in range(3):
            rows += [
                {"sample_id": f"copy{copy_index}", "pos": step} for step in range(6)
            ]
        for gap, start in ((1000, 1_045_000), (1001, 2_095_000), (1000, -2500)):
            rows += [
                {"sample_id": "runs", "pos": start + gap * step} for step in range(7)
            ]
        self.shuffle(rows)
        return make_variant_rows({**row, "imported_at": self.time()} for row in rows)

    def entry(self, key):
        values = {"ensg": self.maybe("G1"), "snv": self.maybe(self.variant())}
        return {**dict(zip(schemas.ENTRY_KEY, key)), **values}

    def entry_key(self):
        gene = self.choice([*GENES[:6], ".", "LAKABI.13", "LAKABI13"])
        return (
            self.choice(SAMPLES),
            gene,
            self.choice([1, 1, 2, 2, 3, 9, 10, 0, -1, 1200]),
        )

    def entries(self):
        return [
            self.entry(key) for key in sorted({self.entry_key() for _ in range(300)})
        ]

    def updates(self, entries):
        keys = [
            tuple(row[name] for name in schemas.ENTRY_KEY)
            for row in self.sample(entries, 20)
        ]
        keys += [("new", *self.entry_key()[1:]) for _ in range(10)]
        rows = [
            {**self.entry(key), "update_id": update_id, "issued_at": self.time()}
            for update_id, key in enumerate(self.choices(keys, k=120))
        ]
        return rows + rows[:15]

    def document_entry(self):
        values = {
            label: self.table_cell(label)
            for label in ("CHROM", "POS", "REF", "GEN[0].AR")
        }
        values |= {
            "DB": self.choice(["true", "false", "."]),
            "CALLERS_COUNT": self.choice("23."),
        }
        values |= {"ID": ".", "RNA_ALT_FREQ": self.choice(["1", "0.5"]), "ALT": None}
        values["ANN[*]"] = {"EFFECT": self.choice([*EFFECTS, ""])}
        return {
            "ENSG": self.choice(["G1", "."]),
            "snvs": values,
            "#9": {"inner": "not an entry"},
        }

    def documents(self):
        make_entry = self.document_entry
        full_doc = json.dumps(
            {
                "Sample_ID": "007",
                "#1": {"#2": make_entry()},
                "AB": {
                    "#1": make_entry(),
                    "#010": make_entry(),
                    "#x": {"#3": make_entry()},
                    "#4": "text",
                },
                "BARE": {"#5": {}},
                "C": {
                    "1": {"#1": make_entry(), "2": {"é": {"#1": make_entry()}}},
                    "list": [{"#1": make_entry()}],
                },
                "": {"": {"#1": make_entry()}},
            }
        )
        doc_without_sample_id = json.dumps(
            {"G": {f"#{number}": make_entry() for number in range(1, 30)}}
        )
        bodies = [
            full_doc,
            full_doc,
            f" {doc_without_sample_id}\n",
            full_doc[:-1],
            full_doc + "}",
            f"[{full_doc}]",
            "",
            "null",
        ]
        bodies += ['{"Sample_ID": "S1"}', "{'G': {'#1': {}}}"]
        return [
            {"document_id": document_id, "body": body}
            for document_id, body in enumerate(bodies)
        ]

    def register(self):
        return [
            {
                "sample_id": sample_id,
                "study": {"chain0": "TUSQ", "copy1": "tusq", "copy2": "TUSQ "}.get(
                    sample_id
                ),
                "patient_id": self.maybe(self.randint(1, 3)),
                "visit": self.maybe(self.choice([1, 2, 3, 7, 9])),
            }
            for sample_id in [
                *SAMPLES[:-1],
                "unsequenced",
                "chain0",
                "chain1",
                "copy1",
                "copy2",
            ]
        ]

    def labels(self, variants):
        delays = [timedelta(hours=hours) for hours in (-24, 0, 0, 5, 336)]
        delays += [
            timedelta(hours=-24, microseconds=-1),
            timedelta(hours=336, microseconds=1),
        ]
        rows = [
            {
                "variant_id": self.choice([row["variant_id"]] * 20 + [-1]),
                "assay": self.choice(["resequencing", "rna_splicing"]),
                "outcome": self.choice([0, 0, 1, 1, 2, None]),
                "reported_at": row["imported_at"] + self.choice(delays),
            }
            for row in self.choices(variants, k=900)
        ]
        return rows + rows[:30]

    def panels(self):
        genes_by_panel = {
            "key_genes": ["ALPHA", "ALPHA", "BETA.1", "GÈNE", "absent", None],
            "repair": ["ALPHA", "beta1", "."],
        }
        return [
            {"panel": panel, "gene": gene}
            for panel in genes_by_panel
            for gene in genes_by_panel[panel]
        ]
