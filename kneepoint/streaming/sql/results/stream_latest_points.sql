-- uses: clean_curve_points
SELECT * EXCLUDE (superseded) FROM clean_curve_points
