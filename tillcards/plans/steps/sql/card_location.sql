-- uses: due_cards
SELECT *, card_key || '.html' AS filename, 'https://cards.example.com/' || filename AS url
FROM due_cards
