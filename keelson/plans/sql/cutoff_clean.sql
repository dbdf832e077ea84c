-- Points whose six features are all non-null and strictly inside (-10, 10).
SELECT * FROM points
WHERE abs(x0) < 10 AND abs(x1) < 10 AND abs(x2) < 10 AND abs(x3) < 10 AND abs(x4) < 10 AND abs(x5) < 10
