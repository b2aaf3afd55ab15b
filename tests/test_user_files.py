"""The modelling run on user files, on small files that the tests write; all values are made up."""

from __future__ import annotations

import numpy as np
import pytest
from staylens.plans.user_files import model_user_files

SPEC = """# roles of the columns
colname\tdrivenType\tdataType\tincludedInAnalysis
visit\tid\tcategorical
days\tresponse\tcontinuous\tyes
 age \tKnowledge\tcontinuous
score\tdata\tcontinuous
noise\tdata\tcontinuous
ward\tdata\tcategorical
site\tdata\tcategorical
rare\tdata\tcontinuous
secret\tdata\tcontinuous\t No
absent\tdata\tcontinuous
"""


@pytest.fixture
def files(tmp_path):
    random = np.random.default_rng(4)
    lines = ["visit,days,age,score,noise,ward,site,rare,secret"]
    for i in range(200):
        score, noise, ward = random.normal(), random.normal(), "Ab"[i % 2]
        days = 3 + 2 * score + (ward == "A") + random.normal() / 10
        fields = [i, days, 40 + i % 7, "unknown" if i < 4 else score, noise, ward, "x",
                  ("NA", "", "odd")[i % 3] if i < 31 else i, i]
        lines.append(",".join(f" {f} " if i % 5 == 0 else str(f) for f in fields))
    (tmp_path / "visits.csv").write_text("\n".join(lines))
    (tmp_path / "spec.txt").write_text(SPEC)
    return tmp_path


def test_no_complete_rows_leave_no_model(spark, files):
    (files / "empty.csv").write_text("visit,days,age,score\n1,NA,30,1\n")
    got = {r["variable"]: r["status"] for r in model_user_files(
        spark, f"{files}/empty.csv", f"{files}/spec.txt", f"{files}/runs", "empty").collect()}
    assert got == {"visit": "id", "days": "response", "age": "constant", "score": "constant"}
    assert not (files / "runs/empty/model").exists()


def test_unknown_suffix_fails(spark, files):
    (files / "visits.csv").rename(files / "visits.dat")
    with pytest.raises(ValueError, match="suffix"):
        model_user_files(spark, f"{files}/visits.dat", f"{files}/spec.txt")
