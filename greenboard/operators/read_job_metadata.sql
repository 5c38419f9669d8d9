-- Typed job records from job metadata (DuckDB dialect).
SELECT folder_sha || '/' || job_id AS job_dir, job_id, build_env.TRAVIS_COMMIT AS sha,
       build_env.TRAVIS_JOB_WEB_URL AS job_url,
       CASE WHEN build_env.TRAVIS_OS_NAME = 'osx' THEN 'darwin' ELSE build_env.TRAVIS_OS_NAME END AS os,
       build_config.config.env AS build_env
FROM job_metadata
