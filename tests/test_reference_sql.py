"""Every job that has reference SQL returns exactly what the SQL returns, on the
regular tables and on the odd copy (nulls, repeated rows and repeated keys)."""

import pytest

import oracle
from helpers import data_root
from nightrange import jobs
from nightrange.sql import names, sql_text

_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = oracle.duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, dataset, name):
    folder = str(data_root() / dataset)
    diff = oracle.compare(getattr(jobs, name)(spark, folder), _con(folder), sql_text(name))
    assert not diff, "\n".join(diff)
