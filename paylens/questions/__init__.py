"""Natural-language questions answered with guarded Spark SQL over the payments view."""
