-- uses: shaped_samples
SELECT * FROM shaped
