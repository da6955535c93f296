-- uses: english_tweets
SELECT id,
    list_reduce(
        list_prepend(text, [token FOR token IN banned_tokens IF length(token) > 2]),
        lambda so_far, token:
            replace(so_far, token, token[1] || repeat('*', length(token) - 2) || token[-1])
    ) AS censored,
    CAST(len(banned_tokens) AS INTEGER) AS banned_count
FROM english_tweets
