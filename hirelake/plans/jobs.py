"""Registry of jobs that read a folder of stored tables: name -> function of
``(spark, tables_dir)``.  Used by the command line (``python -m hirelake run``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import catalog, documents, fields, learning, reports, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # field extraction over landed texts
    "file_names": fields.file_names,
    "positions": fields.positions,
    "class_codes": fields.class_codes,
    "start_dates": fields.start_dates,
    "salaries": fields.salaries,
    "requirements": fields.requirements,
    "benefits": fields.benefits,
    "duties": fields.duties,
    "selections": fields.selections,
    "experience": fields.experience,
    "education": fields.education,
    "locations": fields.locations,
    "loose_headings": fields.loose_headings,
    "loose_positions": fields.loose_positions,
    "loose_class_codes": fields.loose_class_codes,
    "document_postings": fields.document_postings,
    "page_postings": fields.page_postings,
    "rendered_orders": fields.rendered_orders,
    # reports over the posting table
    "market_summary": reports.market_summary,
    "education_experience_cube": reports.education_experience_cube,
    "hiring_trends": reports.hiring_trends,
    "salary_benchmark": reports.salary_benchmark,
    "job_board": reports.job_board,
    "top_positions": reports.top_positions,
    "salary_by_location": reports.salary_by_location,
    "salary_band_histogram": reports.salary_band_histogram,
    "salary_outliers_by_position": reports.salary_outliers_by_position,
    "application_channels": reports.application_channels,
    "salary_trend_by_month": reports.salary_trend_by_month,
    "degree_mix_by_position": reports.degree_mix_by_position,
    "experience_salary_curve": reports.experience_salary_curve,
    "postings_per_class_code": reports.postings_per_class_code,
    "hourly_salary_postings": reports.hourly_salary_postings,
    "approx_salary_quantiles": reports.approx_salary_quantiles,
    "approx_distinct_positions": reports.approx_distinct_positions,
    "top_skills": reports.top_skills,
    "field_fill_rates": reports.field_fill_rates,
    "duplicate_postings_report": reports.duplicate_postings_report,
    "distinct_postings": reports.distinct_postings,
    "requirements_or_empty": reports.requirements_or_empty,
    "validate_postings": reports.validate_postings,
    "skill_demand_by_month": reports.skill_demand_by_month,
    "skill_pair_cooccurrence": reports.skill_pair_cooccurrence,
    "salary_premium_by_skill": reports.salary_premium_by_skill,
    "skills_gap": reports.skills_gap,
    "title_code_clusters": reports.title_code_clusters,
    "salary_kmeans_bands": reports.salary_kmeans_bands,
    "job_terms_history": reports.job_terms_history,
    "record_fields": reports.record_fields,
    "search_postings": reports.search_postings,
    "sql_over_postings": catalog.sql_over_postings,
    # listed binary files
    "selected_documents": documents.selected_documents,
    "decoded_documents": documents.decoded_documents,
    "pdf_corpus_text": documents.pdf_corpus_text,
    "image_corpus_text": documents.image_corpus_text,
    # streams over the stored tables
    "arrivals_per_window": streams.arrivals_per_window,
    "arrival_sessions": streams.arrival_sessions,
    "salary_sliding_mean": streams.salary_sliding_mean,
    "late_files": streams.late_files,
    "distinct_texts": streams.distinct_texts,
    "job_alerts": streams.job_alerts,
    "job_board_upsert": streams.job_board_upsert,
    # learning
    "salary_prediction": learning.salary_prediction,
    "salary_prediction_eval": learning.salary_prediction_eval,
    "salary_prediction_errors": learning.salary_prediction_errors,
    "pay_effects": learning.pay_effects,
    "job_family_eval": learning.job_family_eval,
    "job_family_accuracy": learning.job_family_accuracy,
    "position_family_classifier": learning.position_family_classifier,
    "posting_topic_groups": learning.posting_topic_groups,
}
