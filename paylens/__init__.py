"""paylens: Spark jobs for payments from drug and device makers to health professionals.

The package turns raw payment extracts into clean tables, audits them, describes
their distribution and concentration, builds one engagement profile per
professional labelled by next-year retention, trains and explains a retention
model, segments the profiles and answers natural-language questions with
guarded Spark SQL.  Every operator is a ``DataFrame -> DataFrame`` function;
nothing is collected to the driver except small fitted parameters.
"""

__version__ = "0.1.0"
