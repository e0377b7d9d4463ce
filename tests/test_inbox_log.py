import datetime as dt
import json

from wardflow.operators.verdicts import inbox_log
from wardflow.sources.schemas import SCHEMAS


def test_treatment_success_echoes_body_with_mapping_ids(spark):
    """Made-up requests: a treatment with odd service entries, a failed one, a non-JSON body."""
    entries = [{"MedSerCode": "XN1", "PCReqDltVoucherNo": "CT9", "ParaClinQty": 2},
               {"MedSerCode": "XN2", "PCReqDltVoucherNo": None},
               {"MedSerCode": "XN3", "PCReqDltVoucherNo": ""},
               {"MedSerCode": "XN4", "MappingID": "old", "PCReqDltVoucherNo": "CT7"},
               {"MedSerCode": "XN5"}, "not an object"]
    bodies = {1: {"PatientCode": "BN1", "ParaClinRequests": entries, "Weight": 61.5},
              2: {"PatientCode": "BN2", "ParaClinRequests": entries},
              3: "not json"}
    rows = []
    for rid, body in bodies.items():
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append({f.name: None for f in SCHEMAS["inbox"].fields} | dict(
            request_id=rid, seq=rid, received_at=dt.datetime(2026, 1, 5), path="/api/emr/treatment", body=text,
            processed=False, retry_count=0))
    inbox = spark.createDataFrame(rows, SCHEMAS["inbox"])
    verdicts = spark.createDataFrame([(1, "success", None), (2, "error", "vitals")],
                                     "request_id long, status string, rule string")
    got = {r.request_id: r for r in inbox_log(verdicts, inbox).collect()}
    assert (got[1].response_code, got[1].processed) == ("000", True)
    assert (got[2].response_code, got[2].processed, got[2].response_body) == ("999", False, None)
    assert (got[3].response_code, got[3].status, got[3].response_body) == ("999", "error", None)
    echoed = json.loads(got[1].response_body)
    assert echoed["Weight"] == 61.5 and echoed["PatientCode"] == "BN1"
    assert [e["MappingID"] if isinstance(e, dict) else e for e in echoed["ParaClinRequests"]] == \
        ["CT9", "", "", "CT7", "", "not an object"]
    assert echoed["ParaClinRequests"][0]["ParaClinQty"] == 2
