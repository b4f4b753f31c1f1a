-- Lines and money per extract and outcome, once all have arrived.
-- uses: rental_audit
SELECT source_file, outcome, n_rows, billed FROM rental_audit
