-- uses: recipient_directory
SELECT card_key, phone, card_key || '.html' AS filename,
       'https://cards.example.com/' || filename AS url,
       to_json({
           campaignName: 'daily_scorecard', destination: phone, userName: phone,
           media: {url: url, filename: filename}
       })::VARCHAR AS payload
FROM recipient_directory
