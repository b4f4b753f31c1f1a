-- Each clean rental on each day of the period on which it is active.
-- uses: clean_rentals, _period_days
SELECT * FROM clean_rentals JOIN _period_days ON date BETWEEN rental_start AND rental_end
