"""Reports over the wildlife-sighting app's tables, one function per report.

Each function takes ``(spark, folder)``, where ``folder`` holds the app's
Parquet tables (``user_actions``, ``bookings``, ``app_users``,
``safe_places``, ``cohort_kpis``, ``activity_export``), and returns a
DataFrame.
"""
