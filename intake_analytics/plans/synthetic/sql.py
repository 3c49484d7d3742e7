"""DuckDB SQL reference implementation of log ID assignment, used to test the Spark job."""

RENUMBERED_UPLOADS = """
SELECT printf('L%010d', row_number() OVER (ORDER BY upload_date, timestamp, user_id, log_id,
    meal_type, food_item, calories, protein_g, carbs_g, fat_g)) AS new_log_id, *
FROM foodlog_uploads"""
