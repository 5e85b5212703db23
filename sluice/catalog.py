"""The hospital sources: contracts and jobs.

These are example data for the engine, which itself is domain-neutral.
Allowed values, unit rules, cleaning rules and identifiers below must stay
exactly as the upstream systems define them.
"""

from __future__ import annotations

from .specs import (AUTO_COERCE, BATCH, CDC_CONTINUOUS, QUARANTINE, STREAMING,
                    Contract, Job)

LOCATIONS = ("ICU_1", "ICU_2", "WARD_A", "WARD_B", "WARD_C", "STEPDOWN_1")

ENCOUNTERS = Contract(
    contract_id="encounter_contract",
    source_id="encounter_master",
    dataset_id="encounter_dataset",
    primary_key=("encounter_id",),
    watermark="last_updated_at",
    required=("encounter_id", "patient_id", "admit_datetime", "age", "gender",
              "expired_flag", "last_updated_at"),
    nullable=("discharge_datetime", "discharge_disposition", "location"),
    types={"encounter_id": "str", "patient_id": "str", "admit_datetime": "datetime",
           "discharge_datetime": "datetime", "age": "int", "gender": "str",
           "admission_type": "str", "admission_service": "str",
           "discharge_disposition": "str", "expired_flag": "bool", "los_days": "float",
           "location": "str", "last_updated_at": "datetime"},
    enums={"gender": ("M", "F", "UNKNOWN", "OTHER"),
           "admission_type": ("EMERGENCY", "URGENT", "ELECTIVE"),
           "discharge_disposition": ("HOME", "TRANSFER", "REHAB", "LAMA", "EXPIRED"),
           "location": LOCATIONS},
    policy=AUTO_COERCE,
    upper=("gender", "admission_type", "admission_service", "discharge_disposition", "location"),
    sentinels={"admission_type": ("EMERGNCY_BAD",)},
)

DIAGNOSES = Contract(
    contract_id="diagnosis_contract",
    source_id="diagnosis_events",
    dataset_id="diagnosis_dataset",
    primary_key=("diagnosis_id",),
    watermark="last_updated_at",
    required=("diagnosis_id", "encounter_id", "diag_sequence", "diag_code", "diag_text",
              "icd_type", "coding_timestamp", "last_updated_at"),
    types={"diagnosis_id": "str", "encounter_id": "str", "diag_sequence": "int",
           "diag_code": "str", "diag_text": "str", "icd_type": "str",
           "coding_timestamp": "datetime", "last_updated_at": "datetime"},
    enums={"icd_type": ("ICD10",)},
    policy=AUTO_COERCE,
    upper=("icd_type",),
    sentinels={"icd_type": ("ICD11_BAD",)},
)

LABS = Contract(
    contract_id="lab_results_contract",
    source_id="lab_results",
    dataset_id="lab_results_dataset",
    primary_key=("lab_result_id",),
    watermark="last_updated_at",
    required=("lab_result_id", "encounter_id", "patient_id", "result_timestamp", "test_name",
              "result_value", "unit", "last_updated_at"),
    nullable=("normal_range", "result_comment"),
    types={"lab_result_id": "str", "encounter_id": "str", "patient_id": "str",
           "result_timestamp": "datetime", "test_name": "str", "result_value": "float",
           "unit": "str", "normal_range": "str", "result_comment": "str",
           "last_updated_at": "datetime"},
    # allowed units per test name, matched exactly
    units={"Hemoglobin": ("g/dL",), "Potassium": ("mmol/L",), "WBC": ("10^9/L",),
           "Creatinine": ("mg/dL",), "Lactate": ("mmol/L",)},
    policy=QUARANTINE,
)

MORTALITY = Contract(
    contract_id="mortality_contract",
    source_id="mortality_registry",
    dataset_id="mortality_dataset",
    primary_key=("death_record_id",),
    watermark="last_updated_at",
    required=("death_record_id", "patient_id", "encounter_id", "death_datetime",
              "cause_of_death", "service", "location", "last_updated_at"),
    nullable=("doctor",),
    types={"death_record_id": "str", "patient_id": "str", "encounter_id": "str",
           "death_datetime": "datetime", "cause_of_death": "str", "service": "str",
           "doctor": "str", "location": "str", "last_updated_at": "datetime"},
    enums={"service": ("MEDICINE", "PULMONOLOGY", "ICU", "NEPHROLOGY", "CARDIOLOGY"),
           "location": LOCATIONS},
    policy=AUTO_COERCE,
    upper=("service", "location"),
)

VITALS = Contract(
    contract_id="vitals_stream_contract",
    source_id="simulated_vitals_stream",
    dataset_id="vitals_stream_dataset",
    primary_key=("event_id",),
    watermark="source_timestamp",
    required=("event_id", "encounter_id", "event_timestamp", "heart_rate", "respiratory_rate",
              "spo2", "sbp", "dbp", "signal_quality", "device_status", "source_timestamp",
              "last_updated_at"),
    types={"event_id": "str", "encounter_id": "str", "event_timestamp": "datetime",
           "heart_rate": "float", "respiratory_rate": "float", "spo2": "float", "sbp": "float",
           "dbp": "float", "signal_quality": "str", "device_status": "str",
           "source_timestamp": "datetime", "last_updated_at": "datetime"},
    enums={"signal_quality": ("GOOD", "FAIR", "POOR"),
           "device_status": ("ACTIVE", "DELAYED", "DROPPED")},
    policy=AUTO_COERCE,
    upper=("signal_quality", "device_status"),
    sentinels={"signal_quality": ("EXCELLENT_BAD",), "device_status": ("UNKNOWN_DEVICE_BAD",)},
)

CONTRACTS = {c.source_id: c for c in (ENCOUNTERS, DIAGNOSES, LABS, MORTALITY, VITALS)}

# Physical table holding each source's raw extract.
SOURCE_TABLES = {
    "encounter_master": "encounter_master",
    "diagnosis_events": "diagnosis_events",
    "lab_results": "lab_results",
    "mortality_registry": "mortality_registry",
    "simulated_vitals_stream": "vitals_stream",
}

#: Every load, stream and capture job by its id.
JOBS = {j.job_id: j for j in (
    Job("job_initial_load_encounter", "encounter_master", "encounter_dataset", BATCH),
    Job("job_initial_load_diagnosis", "diagnosis_events", "diagnosis_dataset", BATCH),
    Job("job_initial_load_labs", "lab_results", "lab_results_dataset", BATCH),
    Job("job_initial_load_mortality", "mortality_registry", "mortality_dataset", BATCH),
    Job("job_stream_vitals_steady", "simulated_vitals_stream", "vitals_stream_dataset", STREAMING),
    Job("job_stream_vitals_burst", "simulated_vitals_stream", "vitals_stream_dataset", STREAMING),
    Job("job_timestamp_cdc_encounter", "encounter_master", "encounter_dataset", CDC_CONTINUOUS),
    Job("job_timestamp_cdc_diagnosis", "diagnosis_events", "diagnosis_dataset", CDC_CONTINUOUS),
    Job("job_timestamp_cdc_labs", "lab_results", "lab_results_dataset", CDC_CONTINUOUS),
    Job("job_timestamp_cdc_mortality", "mortality_registry", "mortality_dataset", CDC_CONTINUOUS),
    Job("job_timestamp_cdc_vitals", "simulated_vitals_stream", "vitals_stream_dataset", CDC_CONTINUOUS),
    Job("job_trigger_cdc", "simulated_vitals_stream", "vitals_stream_dataset", CDC_CONTINUOUS),
    Job("job_log_cdc", "simulated_vitals_stream", "vitals_stream_dataset", CDC_CONTINUOUS),
)}

SNAPSHOT_JOBS = {
    "encounter_master": "job_initial_load_encounter",
    "diagnosis_events": "job_initial_load_diagnosis",
    "lab_results": "job_initial_load_labs",
    "mortality_registry": "job_initial_load_mortality",
}
