"""Explicit schemas for all inputs, avoiding the extra scan that schema inference requires."""

from collections.abc import Iterable

PAYMENTS_SCHEMA = """
    transaction_id STRING, event_time TIMESTAMP, customer_id STRING, merchant_id STRING,
    merchant_category STRING, payment_method STRING, amount DOUBLE,
    location STRUCT<lat: DOUBLE, lng: DOUBLE>,
    device_info STRUCT<os: STRING, app_version: STRING, device_model: STRING>,
    status STRING, commission_type STRING, commission_amount DOUBLE, vat_amount DOUBLE,
    total_amount DOUBLE, customer_type STRING, risk_level INT, failure_reason STRING
"""

# Message payloads have the same 17 fields as stored payments, but ``event_time`` is named ``timestamp``.
PAYMENT_PAYLOAD_SCHEMA = PAYMENTS_SCHEMA.replace("event_time", "timestamp")

MESSAGES_SCHEMA = (
    "msg_offset BIGINT, received_at TIMESTAMP, msg_key STRING, payload STRING"
)

CUSTOMER_PROFILES_SCHEMA = """
    customer_id STRING, total_transactions BIGINT, avg_transaction_amount DOUBLE,
    stddev_transaction_amount DOUBLE, max_transaction_amount DOUBLE, min_transaction_amount DOUBLE,
    customer_type STRING
"""

FILM_PAGES_SCHEMA = "fetch_id BIGINT, url STRING, html STRING"

RAW_FILMS_SCHEMA = """
    movie_id BIGINT, movie_name STRING, release_date STRING, rating STRING, genre STRING, run_time STRING,
    certification STRING, overview STRING, tagline STRING, director STRING, language STRING, budget STRING,
    revenue STRING, normal_keywords STRING, tone_keywords STRING, cast_members STRING, reviews STRING,
    content_score STRING, content_score_description STRING
"""

FILM_RATINGS_SCHEMA = "id BIGINT, user_id BIGINT, item_id BIGINT, label DOUBLE"

TRUST_EDGES_SCHEMA = (
    "id BIGINT, user_id_trustor BIGINT, user_id_trustee BIGINT, trust_value INT"
)

PATIENTS_SCHEMA = """
    id BIGINT, birth_date STRING, diagnosis_date STRING, surgery_date STRING, height STRING, weight DOUBLE,
    urban_rural STRING, occupation STRING, insurance_type STRING, family_history STRING, cancer_type STRING,
    stage_at_diagnosis STRING, tumor_size DOUBLE, symptoms STRING, chemotherapy_drugs STRING,
    radiation_sessions INT, immunotherapy STRING, targeted_therapy STRING, recurrence_status STRING,
    smoking_history STRING, alcohol_use STRING, label INT
"""

DAILY_DEMAND_SCHEMA = """
    id BIGINT, station_id BIGINT, date_text STRING, season_id INT, year INT, month INT, is_holiday INT,
    weekday INT, is_workingday INT, weather_condition INT, temperature DOUBLE, feels_like_temp DOUBLE,
    humidity DOUBLE, wind_speed DOUBLE, total_users INT
"""

FOOTBALL_MATCHES_SCHEMA = """
    match_id BIGINT, group_id BIGINT, home_team STRING, away_team STRING, home_goals INT, away_goals INT,
    wcm INT, status INT, dif_inter_match INT, dif_inter_match_won INT, dif_inter_match_lost INT,
    dif_inter_match_tie INT, dif_inter_goals_sco INT, dif_inter_goals_con INT, dif_wc_match INT,
    dif_wc_match_won INT, dif_wc_match_lost INT, dif_wc_match_tied INT, dif_wc_goals_sco INT,
    dif_wc_goals_con INT
"""

POLLS_SCHEMA = "candidate STRING, poll_date DATE, respondents BIGINT, support DOUBLE"

FORUM_COMMENT_TYPE = "STRUCT<cbody: STRING, cdate: STRING, cusername: STRING>"
FORUM_COMMENTS_TYPE = f"ARRAY<{FORUM_COMMENT_TYPE}>"
FORUM_QUESTIONS_SCHEMA = f"qid BIGINT, qbody STRING, comments {FORUM_COMMENTS_TYPE}"
FORUM_EXPORT_SCHEMA = "qid VARIANT, qbody STRING, comments VARIANT"

CHOICE_QUESTIONS_SCHEMA = """
    question_id BIGINT, split STRING, video_id STRING, fold_ind STRING, startphrase STRING, sent1 STRING,
    sent2 STRING, gold_source STRING, ending0 STRING, ending1 STRING, ending2 STRING, ending3 STRING, label INT
"""

FORUM_RELEVANCE_SCHEMA = "judgement_id BIGINT, query_text STRING, qid BIGINT, grade INT"

IMAGE_FILES_SCHEMA = "file_id BIGINT, path STRING, content BINARY"

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

TABLE_SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "payment_messages": MESSAGES_SCHEMA,
    "film_pages": FILM_PAGES_SCHEMA,
    "raw_films": RAW_FILMS_SCHEMA,
    "film_ratings": FILM_RATINGS_SCHEMA,
    "trust_edges": TRUST_EDGES_SCHEMA,
    "patients": PATIENTS_SCHEMA,
    "daily_demand": DAILY_DEMAND_SCHEMA,
    "football_matches": FOOTBALL_MATCHES_SCHEMA,
    "forum_questions": FORUM_QUESTIONS_SCHEMA,
    "forum_relevance": FORUM_RELEVANCE_SCHEMA,
    "choice_questions": CHOICE_QUESTIONS_SCHEMA,
    "image_files": IMAGE_FILES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def fields(names: Iterable[str], data_type: str = "STRING") -> str:
    """Build a DDL string for several columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)
