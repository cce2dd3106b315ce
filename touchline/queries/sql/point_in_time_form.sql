-- uses: form_at_kick_off
SELECT * FROM form_at_kick_off
