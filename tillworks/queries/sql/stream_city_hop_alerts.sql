WITH seen AS (SELECT DISTINCT user_id, event_time, city FROM timed)
SELECT this.*, other.event_time AS other_time, other.city AS other_city
FROM seen this JOIN seen other
    ON other.user_id = this.user_id AND other.city != this.city
    AND other.event_time BETWEEN this.event_time - INTERVAL 600 SECOND AND this.event_time
QUALIFY row_number() OVER (
    PARTITION BY this.user_id, this.event_time, this.city ORDER BY other_time DESC, other_city
) = 1
