"""Rule-driven data-quality validation and routing on Apache Spark.

Main entry points::

    from dqsieve import validate, run, Outputs, JdbcTable

    result = validate(spark, source_df, rules_df, checks_df)     # score, no writes
    summary = run(spark, source_df, rules_df, checks_df,
                  Outputs("/out/passed", "/out/quarantine", "/out/dq_log"))

See ``dqsieve.plans.pipeline`` for the run, ``dqsieve.operators`` for the
building blocks, ``dqsieve.streaming`` for streaming validation and
``dqsieve.plans.cli`` for the command line.
"""

from dqsieve.plans.pipeline import Outputs, Validation, run, validate

__all__ = ["Outputs", "Validation", "run", "validate"]
